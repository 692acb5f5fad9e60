"""Tests comparing BPE encoding and decoding with the tokenizers library. The malformed texts are synthetic."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, jobs
from tallyhouse.llm.merges import SHORT_WORD_LIMIT
from tests.comparing import assert_rows_equal

EDGE_CASE_STRINGS = [
    None,
    "",
    " \t\n",
    "Hello, World!  It's 2024; they'LL   go.",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ﬁ e\u0301 \u212b 한국어 \u1112\u1161\u11ab",
    "a\u00a0b\u2028c\x1cd\x85e\u200bf\0g",
    "<|endoftext|>x<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    "🙂👩‍👩‍👧 𐐀 ẞ \U0001e900 \ua7cb \U0010ffff",
    *(
        "a" * length
        for length in (
            SHORT_WORD_LIMIT - 1,
            SHORT_WORD_LIMIT,
            SHORT_WORD_LIMIT + 1,
            1001,
        )
    ),
    "internationalisation" * 5_000,
    "many short words " * 100_000,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def get_expected_token_ids(reference: Tokenizer, texts: list) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in reference.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_tokenizers_match(tokenizer_pair, texts: list) -> None:
    vocabulary, reference = tokenizer_pair
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    expected = get_expected_token_ids(reference, texts)
    assert [
        text
        for text, ids, expected_ids in zip(texts, encoded.to_pylist(), expected)
        if ids != expected_ids
    ] == []
    assert vocabulary.decode(encoded).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@given(st.lists(st.text() | st.text("ab's1 .\n"), min_size=1))
@settings(deadline=None, max_examples=60)
def test_token_ids_match_reference_for_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_character_classes_and_lowercasing_match_reference(both):
    code_points = [*range(0xD800), *range(0xE000, 0x10000), *range(0x10000, 0x20000, 7)]
    assert_tokenizers_match(
        both, [f"a{chr(code_point)}1 {chr(code_point)}." for code_point in code_points]
    )


def test_merges_match_reference_for_short_and_long_words(both):
    rng = random.Random(0)
    assert_tokenizers_match(
        both,
        [
            "".join(rng.choices("aeinrst", k=length))
            for length in range(1, 4 * SHORT_WORD_LIMIT)
        ],
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(both):
    vocabulary, reference = both
    rng = random.Random(0)
    id_sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(60_000)]) for _ in range(12)]
        for _ in range(300)
    ]
    decoded = vocabulary.decode(
        pa.array([*id_sequences, None, [None, -1]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [
        *reference.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "",
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_columns_for_edge_case_rows(table, both, packed):
    vocabulary, reference = both
    rows = [
        (index, text, "replaced", "kept")
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ] + [(None, "twice", "", "")] * 2
    docs = table("id int, `the.text` string, token_ids string, row string", rows)
    result = bpe.decode(
        bpe.encode(docs, vocabulary, "the.text", packed=packed), vocabulary
    )
    assert result.columns == [*docs.columns, "decoded"]
    expected = [
        (
            row[0],
            np.array(ids, "<u4").tobytes() if packed else ids,
            row[3],
            reference.decode(ids, False),
        )
        for row, ids in zip(
            rows, get_expected_token_ids(reference, [row[1] for row in rows])
        )
    ]
    assert_rows_equal(result.select("id", "token_ids", "row", "decoded"), expected)


def test_round_trip_handles_empty_and_all_null_input(table, both):
    for rows in [], [(None,)]:
        encoded = bpe.encode(table("text string", rows), both[0], packed=True)
        assert_rows_equal(bpe.decode(encoded, both[0]), [(None, b"", "")] * len(rows))


def test_byte_level_round_trip_is_lossless():
    vocabulary = bpe.Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    assert (
        vocabulary.decode(
            vocabulary.encode(pa.array(EDGE_CASE_STRINGS[1:]))
        ).to_pylist()
        == EDGE_CASE_STRINGS[1:]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": None},
        {"decoder": {"type": "Fuse"}},
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / jobs.VOCABULARY_FILE).read_text()
    )
    (tmp_path / "changed.json").write_text(json.dumps(config | change))
    with pytest.raises(ValueError, match="supported"):
        bpe.Vocabulary(str(tmp_path / "changed.json"))


def test_round_trip_job_digests_match_reference(spark, data_dir):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()

    def compute_digests(ids: list[int]) -> list[str]:
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        return [hashlib.sha256(payload).hexdigest() for payload in payloads]

    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, ids in zip(
            docs["doc_id"], get_expected_token_ids(reference, docs["text"])
        )
    ]
    assert_rows_equal(jobs.token_round_trip(spark, data_dir), expected)
