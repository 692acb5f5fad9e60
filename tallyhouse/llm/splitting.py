"""Text normalisation and pre-tokenization as configured in a ``tokenizer.json`` file."""

import json
import re
import unicodedata
from collections.abc import Iterable
from functools import cache, cached_property
from itertools import groupby

import regex
import tokenizers

# Default split pattern for byte-level tokenizers, used unless the tokenizer file specifies another.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


CHAR_TO_BYTE = {char: byte for byte, char in enumerate(byte_alphabet())}
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_CHARACTER_CLASS = re.compile(r"\[(?:\\.|[^\]\\])+\]|\\[pP]\{\w+\}|\\[dDsSwW]|(\\.)")


@cache
def _stable_unicode_characters() -> str:
    """Return the characters whose category, case and composition are stable across Unicode versions."""
    old_category = unicodedata.ucd_3_2_0.category
    assigned_chars = (
        char
        for char in map(chr, range(0x10000))
        if old_category(char) not in ("Cn", "Cs")
    )
    return "".join(
        char
        for char in assigned_chars
        if old_category(char) == unicodedata.category(char)
    )


def _format_character_ranges(chars: Iterable[str]) -> str:
    """Format characters, given in ascending order, as ranges for a regex character class."""
    runs = (
        list(run)
        for _, run in groupby(enumerate(chars), lambda pair: ord(pair[1]) - pair[0])
    )
    return "".join(f"{re.escape(run[0][1])}-{re.escape(run[-1][1])}" for run in runs)


@cache
def _compile_stable_text_pattern() -> re.Pattern:
    return re.compile(f"[{_format_character_ranges(_stable_unicode_characters())}]*+")


@cache
def _compile_for_stable_characters(pattern: str) -> re.Pattern:
    """Compile a pattern with its classes expanded to stable characters, which ``re`` matches by table lookup."""

    def expand_character_class(match: re.Match) -> str:
        if match[1]:
            return match[1]
        members = regex.findall(match[0], _stable_unicode_characters())
        return f"[{_format_character_ranges(members)}]" if members else "(?!)"

    return re.compile(_CHARACTER_CLASS.sub(expand_character_class, pattern))


def _flatten_steps(stage: dict | None, key: str) -> list[dict]:
    if stage is None:
        return []
    return (
        [step for child in stage[key] for step in _flatten_steps(child, key)]
        if stage["type"] == "Sequence"
        else [stage]
    )


class PreTokenizer:
    """The normaliser and pre-tokenizer of a byte-level BPE tokenizer. Unsupported steps raise ``ValueError``."""

    def __init__(self, spec: dict):
        self._normalisers = _flatten_steps(spec["normalizer"], "normalizers")
        for step in self._normalisers:
            if step["type"] not in ("NFC", "Lowercase") and "Regex" not in step.get(
                "pattern", {}
            ):
                raise ValueError(f"Unsupported normaliser: {step}")
        match _flatten_steps(spec["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self._word = BYTE_LEVEL_PATTERN
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if not regex.compile(pattern).groups:
                self._word = pattern
            case steps:
                raise ValueError(f"Unsupported pre-tokenizer: {steps}")
        empty_model_spec = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._steps_json = json.dumps(spec | empty_model_spec)

    def split(self, text: str) -> list[str] | list[bytes]:
        """Normalise a text and split it into words. The text must not contain added tokens."""
        is_stable = _compile_stable_text_pattern().fullmatch
        # Some uppercase letters gained a lowercase form in later Unicode versions, so check the normalised text too.
        if is_stable(text) and is_stable(normalised := self._normalise(text)):
            return _compile_for_stable_characters(self._word).findall(normalised)
        return self._split_by_library_tables(text)

    def _normalise(self, text: str) -> str:
        for step in self._normalisers:
            if step["type"] == "NFC":
                text = unicodedata.normalize("NFC", text)
            elif step["type"] == "Lowercase":
                # Tokenizers lowercase each character independently, whereas Python special-cases a final sigma.
                text = text.replace("Σ", "σ").lower()
            elif step == _COLLAPSE_WHITESPACE_STEP:
                # Equivalent to the configured pattern, but skips no-op replacements of single spaces.
                text = _compile_for_stable_characters(r"\s(?:\s+|(?<! ))").sub(
                    " ", text
                )
            else:
                text = _compile_for_stable_characters(step["pattern"]["Regex"]).sub(
                    step["content"].replace("\\", r"\\"), text
                )
        return text

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._steps_json)

    def _split_by_library_tables(self, text: str) -> list[bytes]:
        """Split with ``tokenizers``: several times slower, but uses the Unicode tables that define the vocabulary."""
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        return [
            bytes(map(CHAR_TO_BYTE.get, word))
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]
