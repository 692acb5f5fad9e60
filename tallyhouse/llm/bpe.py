"""Byte-pair encoding and decoding of whole documents with a given vocabulary.

Neither needs a shuffle. A task splits about a megabyte of text into words, applies the merges once per distinct word
using rank arrays (see `tallyhouse.llm.merges`), and reuses the tokens for every occurrence of that word.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import quoted_column
from tallyhouse.llm.merges import REMOVED_TOKEN, Merges
from tallyhouse.llm.splitting import CHAR_TO_BYTE, PreTokenizer, byte_alphabet
from tallyhouse.llm.tasks import prepare_workers, make_text_udf

# This byte never occurs in valid UTF-8, so it distinguishes added tokens from words.
_ADDED_TOKEN_MARKER = b"\xff"
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """A byte-level BPE vocabulary loaded from ``tokenizer.json``, with an optional end-of-word suffix.

    Truncation and padding are never applied. The file is read on the driver, and its lookup tables (about two
    megabytes) are serialized with the tasks.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        self._merges = Merges.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in rules]
        )
        self._byte_ids = np.array([vocab[char] for char in byte_alphabet()], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in byte_alphabet()], np.int32
        )
        self._splitter = PreTokenizer(spec)

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        byte_level = spec["decoder"] is not None
        id_to_bytes = {
            id_: _token_to_bytes(token, byte_level)
            for token, id_ in (vocab | self._added).items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(id_) for id_ in range(max(id_to_bytes) + 2)], pa.binary()
        )
        self._separator = b"" if byte_level else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, word_offsets = [], [0]
        for text in texts.to_pylist():
            for i, segment in enumerate(self._added_token.split(text or "")):
                words += (
                    [_ADDED_TOKEN_MARKER + segment.encode()]
                    if i % 2
                    else self._splitter.split(segment)
                )
            word_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.binary()).dictionary_encode()
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(word_offsets), tokens.values
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = _get_data_and_offsets(words)
        symbols = self._byte_ids[data]
        last_byte_indices = offsets[1:] - 1
        symbols[last_byte_indices] = self._last_byte_ids[data[last_byte_indices]]
        tokens = self._merges.apply(symbols, offsets)
        for word_idx in np.flatnonzero(data[offsets[:-1]] == _ADDED_TOKEN_MARKER[0]):
            tokens[offsets[word_idx] : offsets[word_idx + 1]] = REMOVED_TOKEN
            tokens[offsets[word_idx]] = self._added[
                words[word_idx].as_py()[1:].decode()
            ]
        valid_indices = np.flatnonzero(tokens != REMOVED_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(valid_indices, offsets).astype(np.int32),
            tokens[valid_indices],
        )

    def decode(self, tokens: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = tokens.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        pieces = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        valid_indices = np.flatnonzero(pieces.is_valid().to_numpy(zero_copy_only=False))
        offsets = np.concatenate(
            [[0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy())]
        )
        by_text = pa.ListArray.from_arrays(
            np.searchsorted(valid_indices, offsets).astype(np.int32), pieces.drop_null()
        )
        joined = pc.binary_join(by_text, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Add a column with the token ids of each full text, as an array or, if ``packed``, little-endian 32-bit integers.

    No special tokens are inserted, but those already in a text are mapped to their ids. Null or empty text yields no
    tokens. Every row is encoded, including duplicates, and keeps its other columns; an existing ``output_column`` is
    replaced. Merges of equal rank within a word are applied left to right. Encoding time is roughly linear in word
    length, even for very long words.
    """
    if packed:
        encode_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: _pack_tokens(vocabulary.encode(texts)),
            "binary",
        )
    else:
        encode_udf = make_text_udf(docs.sparkSession, vocabulary.encode, "array<int>")
    return docs.withColumn(
        output_column, encode_udf(quoted_column(text_column, "string"))
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from either output format of `encode`, including special tokens.

    A vocabulary without a decoder yields its raw tokens separated by spaces. Null decodes to an empty string, and an
    existing ``output_column`` is replaced.
    """
    prepare_workers(df.sparkSession)

    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(
            ids if pa.types.is_list(ids.type) else _unpack_tokens(ids)
        )

    return df.withColumn(
        output_column, F.arrow_udf(decode_ids, "string")(quoted_column(ids_column))
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in spec["added_tokens"])
    ]
    unsupported += [
        part["type"]
        for part, kind in ((model, "BPE"), (decoder, "ByteLevel"))
        if part.get("type", kind) != kind
    ]
    if unsupported:
        raise ValueError(
            f"The tokenizer file uses what is not supported: {', '.join(unsupported)}"
        )


def _token_to_bytes(token: str, byte_level: bool) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if byte_level and CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _get_data_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pack_tokens(tokens: pa.ListArray) -> pa.BinaryArray:
    offsets = 4 * tokens.offsets.to_numpy()
    data = tokens.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(tokens), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _unpack_tokens(packed: pa.Array) -> pa.ListArray:
    data, offsets = _get_data_and_offsets(packed.cast(pa.binary()).fill_null(b""))
    if (offsets % 4).any():
        raise ValueError("Packed token ids take four bytes each")
    return pa.ListArray.from_arrays(offsets // 4, data.view("<u4"))
