"""Tests for line, paragraph and passage deduplication."""

import random

import pytest

from casewright.llm import queries
from casewright.llm.repeats import RepeatConfig, remove_repeats
from tests.helpers import assert_rows_equal, collect_rows, read_rows
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)

LINE_DEDUP_CONFIG = RepeatConfig(min_words=1, passage_words=None)


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def get_word_ngrams(text, n):
    words = text.lower().split()
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def test_line_deduplication_matches_sequential_reference(spark):
    rng = random.Random(1)
    lines = [
        " ".join(generate_words(seed, rng.randint(1, 6))) for seed in range(150)
    ] + ["hot line"] * 70
    formatters = [str, str.upper, lambda line: f" {line.replace(' ', chr(9))}\r"]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(lines, k=rng.randint(1, 8))
        )
        for _ in range(80)
    ]
    seen, expected = set(), []
    for text in texts:
        normalized_lines = dict.fromkeys(
            tuple(line.lower().split()) for line in text.split("\n")
        )
        expected.append([words for words in normalized_lines if words not in seen])
        seen.update(normalized_lines)
    result = remove_repeats(table(spark, enumerate(texts)), LINE_DEDUP_CONFIG)
    for doc_id, text, removed_spans in collect_rows(result):
        assert [
            tuple(line.lower().split()) for line in text.split("\n") if line
        ] == expected[doc_id]
        assert remove_spans(texts[doc_id], removed_spans) == text


def test_paragraph_deduplication_reports_code_point_offsets(spark):
    rows = [(2, "😀 İ\n\nÉté\nb\n \nc"), (1, "été b\n\nc d")]
    result = remove_repeats(
        table(spark, rows), RepeatConfig("paragraph", 1, None)
    ).orderBy("doc_id")
    assert collect_rows(result) == [
        (1, "été b\n\nc d", []),
        (2, "😀 İ\n\nc", [(5, 13)]),
    ]


def test_removes_duplicate_passages_at_any_offset_and_keeps_short_duplicates(spark):
    rng, rows = random.Random(2), []
    for case in range(60):
        passage = generate_words(case, rng.choice([34, 50, 51, 120]))
        for copy_index in range(2):
            words = (
                generate_words((case, copy_index), rng.randrange(30))
                + passage
                + generate_words((copy_index, case, 0), 9)
            )
            text = "".join(word + rng.choice("         \n") for word in words)
            rows.append(
                (100 * copy_index + case, text, len(passage) if copy_index else 0)
            )
    docs_df = table(spark, rows, "doc_id long, text string, copied int")
    result = {
        doc_id: text
        for doc_id, text in collect_rows(remove_repeats(docs_df), "doc_id text")
    }
    for doc_id, text, num_copied in rows:
        num_removed = len(text.split()) - len(result[doc_id].split())
        assert (
            max(39, num_copied - 22) <= num_removed <= num_copied
            if num_copied >= 50
            else result[doc_id] == text
        )


def test_handles_edge_case_rows(spark):
    line = " ".join(generate_words(1, 60))
    long_text = " ".join(generate_words(2, 300_000))
    rows = [
        (5, line),
        (5, line),
        (6, line),
        (None, f"{line}\nown"),
        (7, None),
        (8, ""),
        (9, " \n"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, (10, f"{long_text}\n{line}")]), "removed", "units"
    )
    result = remove_repeats(docs_df)
    expected = [
        (5, line),
        (5, line),
        (6, ""),
        (None, "own"),
        (7, None),
        (8, ""),
        (9, " \n"),
    ]
    assert_rows_equal(result, "doc_id text", [*expected, (10, long_text)])
    assert_conflicting_columns_preserved(result)
    assert remove_repeats(docs_df.limit(0)).isEmpty()


def test_null_and_blank_texts_are_unchanged(spark):
    rows = [(1, None), (2, " ")]
    assert_rows_equal(remove_repeats(table(spark, rows)), "doc_id text", rows)


def test_removes_only_previously_seen_text_from_sample_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    result = collect_rows(
        queries.texts_without_repeats(spark, data_dir).orderBy("doc_id")
    )
    seen_ngrams, seen_passages = set(), set()
    for row, (_, text, removed_chars, removed_spans) in zip(
        read_rows(data_dir, "documents"), result, strict=True
    ):
        original = row["text"]
        doc_ngrams = get_word_ngrams(row["text"], 20)
        assert remove_spans(original, removed_spans) == text and removed_chars == len(
            original
        ) - len(text)
        assert seen_passages.isdisjoint(
            set(get_word_ngrams(text, 50)) & set(get_word_ngrams(original, 50))
        )
        if seen_ngrams.isdisjoint(doc_ngrams) and len(set(doc_ngrams)) == len(
            doc_ngrams
        ):
            assert not removed_spans
        seen_ngrams.update(doc_ngrams)
        seen_passages.update(get_word_ngrams(original, 50))


def test_rejects_config_that_could_miss_a_passage():
    with pytest.raises(ValueError, match="passage_words"):
        RepeatConfig(min_words=45, passage_words=50)
