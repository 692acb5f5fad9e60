"""Lexicons of abusive words: a few fixed English lists, and one that is learned from labels in any language."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import (
    chunk_slices,
    positions_in_runs,
    run_bounds,
    sum_over_tasks,
)
from tallyhouse.llm.words import Words, byte_class, text_bytes

# Common English insults, profanity and threat words.
INSULTS = """cretin disgusting dimwit dumb dumbass fool freak halfwit idiot idiotic idiots imbecile jerk loser losers
    lowlife moron moronic morons pathetic scum scumbag stupid ugly vermin worthless"""
PROFANITY = "arsehole asshole bastard bitch bullshit crap dickhead fuck fucker fucking piss prick shit shitty wanker"
THREATS = "choke die hate kill murder punch shoot stab strangle"
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi vous votre tú usted ustedes vosotros"
# Leetspeak characters and the letters they replace.
STAND_INS, STOOD_FOR = "013457@$!", "oieastasi"

STEM_BYTES = (4, 5, 6, 7)
IS_LETTER = byte_class(string.ascii_letters) | (np.arange(256) >= 0x80)
IS_LEET_CHAR = byte_class(STAND_INS)

_LEET_TO_LETTER = np.frombuffer(
    bytes.maketrans(STAND_INS.encode(), STOOD_FOR.encode()), np.uint8
)
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3003}]"
_PRIOR_TEXTS = 3
_MIN_STRENGTH = 0.4
_N_CANDIDATES = 2
_PREFILTER_BITS = 20


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of letters, decoding leetspeak characters between two letters, as in ``id1ot``."""
    data, offsets = text_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " "))
    )
    is_letter = IS_LETTER.take(data)
    data = data.copy()
    leet_indices = find_between_letters(IS_LEET_CHAR.take(data), is_letter)
    data[leet_indices], is_letter[leet_indices] = (
        _LEET_TO_LETTER[data[leet_indices]],
        True,
    )
    return Words.of_kinds(data, offsets, is_letter)


def find_between_letters(mask: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return the indices of the bytes selected by ``mask`` that have a letter on both sides."""
    return np.flatnonzero(mask[1:-1] & is_letter[:-2] & is_letter[2:]) + 1


def hash_terms(words: Words) -> np.ndarray:
    """Return a matrix with word hashes in the first row and stem hashes in the remaining rows."""
    return np.stack([words.hashes(), *map(words.stem_hashes, STEM_BYTES)])


@dataclass(frozen=True)
class TermSet:
    """Hashes of words and stems in ascending order."""

    terms: np.ndarray

    @classmethod
    def of(cls, words: str) -> "TermSet":
        return cls(np.unique(extract_normalized_words(pa.array([words])).hashes()))

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.terms >> 64 - _PREFILTER_BITS] = True
        return prefilter

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the output of `hash_terms` in this set, returning the word index and term index of each match."""
        hashes = terms.ravel()
        candidate_indices = np.flatnonzero(
            self._sieve.take((hashes >> 64 - _PREFILTER_BITS).view(np.int64))
        )
        term_indices = np.minimum(
            np.searchsorted(self.terms, hashes[candidate_indices]), len(self.terms) - 1
        )
        is_match = self.terms[term_indices] == hashes[candidate_indices]
        return (
            candidate_indices[is_match] % max(terms.shape[-1], 1),
            term_indices[is_match],
        )


@dataclass(frozen=True)
class Lexicon:
    """Terms with their *strength*: the smoothed fraction of examples containing the term that are toxic."""

    members: TermSet
    strengths: np.ndarray

    def hits(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching words, in text order, and of the strongest term for each."""
        word_indices, term_indices = self.members.find(terms)
        order = np.lexsort((-self.strengths[term_indices], word_indices))
        strongest = order[run_bounds(word_indices[order])[:-1]]
        return word_indices[strongest], term_indices[strongest]

    def ranked(
        self, text_indices: np.ndarray, term_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text, term) pairs and each term's zero-based rank by strength within its text."""
        text_indices, term_indices = _distinct_pairs(text_indices, term_indices)
        order = np.lexsort((-self.strengths[term_indices], text_indices))
        return (
            text_indices[order],
            term_indices[order],
            positions_in_runs(text_indices[order]),
        )

    def only(self, mask: np.ndarray) -> "Lexicon":
        return Lexicon(TermSet(self.members.terms[mask]), self.strengths[mask])


def learn_lexicons(
    examples: DataFrame, toxic_rate: float, n_folds: int, max_terms: int
) -> list[Lexicon]:
    """Learn one lexicon per held-out fold of `sample_labelled_examples`, plus a final one from all folds.

    The candidates are the ``max_terms`` terms that occur in the most toxic examples. Each toxic example then votes
    for its two strongest. This filters out terms that merely co-occur with real abuse, as in near-duplicate texts.
    The seed terms (built-in insults and profanity) need no votes, and start with a high prior that examples can lower.
    """
    seed_terms = TermSet.of(f"{INSULTS} {PROFANITY}").terms
    candidates = TermSet(
        np.union1d(
            _find_frequent_terms(examples.filter("label = 1"), max_terms), seed_terms
        )
    )
    is_seed = np.isin(candidates.terms, seed_terms)

    def count_texts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk, words in _tokenize_batch(batch):
            word_indices, term_indices = candidates.find(hash_terms(words))
            text_indices, term_indices = _distinct_pairs(
                words.owners[word_indices], term_indices
            )
            np.add.at(
                counts,
                (
                    chunk["draw"].to_numpy()[text_indices] % n_folds,
                    chunk["label"].to_numpy()[text_indices],
                    term_indices,
                ),
                1,
            )

    counts_by_fold = sum_over_tasks(
        examples, (n_folds, 2, len(candidates.terms)), count_texts
    )
    total_counts = counts_by_fold.sum(axis=0)
    lexicons = []
    for n_clean, n_toxic in [
        *(total_counts - fold_counts for fold_counts in counts_by_fold),
        total_counts,
    ]:
        strengths = (n_toxic + _PRIOR_TEXTS * np.where(is_seed, 1, toxic_rate)) / (
            n_toxic + n_clean + _PRIOR_TEXTS
        )
        lexicons.append(
            Lexicon(candidates, strengths).only(
                (strengths >= _MIN_STRENGTH) & (is_seed | (n_toxic > 1))
            )
        )

    def count_votes(votes: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk, words in _tokenize_batch(batch):
            terms = hash_terms(words)
            folds = chunk["draw"].to_numpy() % n_folds
            for fold, lexicon in enumerate(lexicons):
                word_indices, term_indices = lexicon.hits(terms)
                text_indices, term_indices, ranks = lexicon.ranked(
                    words.owners[word_indices], term_indices
                )
                np.add.at(
                    votes[fold],
                    term_indices[
                        (ranks < _N_CANDIDATES) & (folds[text_indices] != fold)
                    ],
                    1,
                )

    max_lexicon_size = max(len(lexicon.strengths) for lexicon in lexicons)
    votes_by_lexicon = sum_over_tasks(
        examples.filter("label = 1"), (len(lexicons), max_lexicon_size), count_votes
    )
    return [
        lexicon.only(
            (votes[: len(lexicon.strengths)] > 0)
            | np.isin(lexicon.members.terms, seed_terms)
        )
        for lexicon, votes in zip(lexicons, votes_by_lexicon)
    ]


def _find_frequent_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _tokenize_batch(batch):
                terms, term_indices = np.unique(hash_terms(words), return_inverse=True)
                _, term_indices = _distinct_pairs(words.owners, term_indices)
                yield pa.record_batch(
                    {"term": terms.view(np.int64), "texts": np.bincount(term_indices)}
                )

    partial_counts = examples.mapInArrow(count_texts, "term long, texts long")
    counts = partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))
    frequent_terms = (
        counts.filter("texts > 1").orderBy(F.desc("texts"), "term").limit(max_terms)
    )
    return frequent_terms.toArrow()["term"].to_numpy().view(np.uint64)


def _tokenize_batch(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    return (
        (batch[rows], extract_normalized_words(batch["text"][rows]))
        for rows in chunk_slices(batch["text"])
    )


def _distinct_pairs(
    text_indices: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | term_indices, axis=None)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF
