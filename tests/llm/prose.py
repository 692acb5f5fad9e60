"""Synthetic text generators for tests."""

import random

SYLLABLES = "ba do ke li mu na po ri sa tu ve zo".split()
STOP_WORDS = "the of and to in".split()


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(5, 14))).capitalize() + "."
        for _ in range(count)
    )
