"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random
import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casewright.llm import bpe, queries
from tests.helpers import assert_rows_equal, collect_rows, read_rows
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"'stdS \n\t\0\x1c\x85\xa0 a1²!é😀漢́",
    "re",
    "ll",
    "  ",
    "aaa",
    "00",
    "----",
]


def encode_texts(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for ids, offsets in chunks
        for start, end in zip(offsets, offsets[1:])
    ]


def get_expected_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("match_special", [True, False])
def test_random_texts_match_reference_with_small_blocks(
    vocabulary, tokenizer, monkeypatch, match_special
):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 40_000)
    monkeypatch.setattr(bpe, "_SYMBOLS_AT_ONCE", 5000)
    tokenizer.encode_special_tokens = not match_special
    rng = random.Random(1)
    fragments = [*TEXT_FRAGMENTS, "<|endoftext|>", "<|endof", "text|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(10_000)
    ]
    texts += ["a" * 9001, "-" * 777, " " * 100]
    encoder = bpe.Encoder(vocabulary, match_special)
    assert encode_texts(encoder, texts) == get_expected_token_ids(tokenizer, texts)


def test_encoding_matches_reference_across_unicode_range(vocabulary, tokenizer):
    characters = [
        chr(n) for n in range(0, sys.maxunicode, 37) if not 0xD800 <= n < 0xE000
    ]
    texts = [f"a{char}1{char} {char}{char}'s!{char}" for char in characters]
    assert encode_texts(bpe.Encoder(vocabulary), texts) == get_expected_token_ids(
        tokenizer, texts
    )


def test_round_trip_handles_edge_cases(spark, vocabulary, tokenizer):
    texts = [
        None,
        "",
        "it's",
        "it's",
        "a<|endoftext|> b",
        " ".join(generate_words(1, 300_000)),
    ]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "ids"
    )
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    expected_texts = [text or "" for text in texts]
    assert collect_rows(result, "text ids") == list(
        zip(expected_texts, get_expected_token_ids(tokenizer, expected_texts))
    )
    assert_conflicting_columns_preserved(result)
    assert collect_rows(
        bpe.encode_and_decode(docs, vocabulary), "decoded ids"
    ) == collect_rows(result, "text ids")
    assert bpe.encode_and_decode(table(spark, []), vocabulary).isEmpty()
    assert bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary).isEmpty()


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # Deliberately invalid UTF-8 byte sequence.
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert_rows_equal(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary), "text", [("a�b",)]
    )


def test_decodes_arbitrary_token_ids(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(400), 50256, 60000], k=6) for _ in range(500)]
    df = table(spark, zip([*id_lists, None, [None, -1, 64]]), "ids array<int>")
    expected = [*tokenizer.decode_batch(id_lists, skip_special_tokens=False), "", "a"]
    assert collect_rows(bpe.decode(df, vocabulary), "text") == list(zip(expected))


def test_round_trip_matches_reference_on_sample_documents(
    spark, sample_data, tokenizer
):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    rows = read_rows(sample_data / "sf0.01", "documents")
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"]),
        )
        for row, ids in zip(
            rows, get_expected_token_ids(tokenizer, [row["text"] for row in rows])
        )
    ]
    assert_rows_equal(
        queries.token_round_trip(spark, sample_data / "sf0.01"), "*", expected
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
