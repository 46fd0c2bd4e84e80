"""Tests for quality metrics against a pure-Python reference, and for quality rule evaluation."""

import random
import re
from collections import Counter

import pytest

from casewright.llm import queries
from casewright.llm.quality import MEASURES, QualityRule, evaluate_quality
from casewright.llm.tables import read_table
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    assert_matches_reference_sql,
    generate_words,
    table,
    with_conflicting_columns,
)


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng, fragments = random.Random(1), [
        *"aaAb😀#|\xa0\x1c   \n\n\t\r\x0b",
        "a a ",
        "a b\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)]
    texts += [
        None,
        "",
        "a a a a",
        "a a a a",
        "x " * 100_000,
        " ".join(generate_words(1, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "kept", "lines"
    )
    result = evaluate_quality(docs_df)
    expected = [(text, *compute_reference_metrics(text or "")) for text in texts]
    assert_rows_equal(result, " ".join(["text", *MEASURES[:5]]), expected)
    assert_conflicting_columns_preserved(result)
    assert evaluate_quality(table(spark, [])).isEmpty()


def test_each_violation_is_reported_in_failed_rules(spark):
    words = [
        word for content_word in generate_words(1, 25) for word in ("the", content_word)
    ]
    lines = [" ".join(words[i : i + 5]) for i in range(0, 50, 5)]
    cases = [
        (" ".join(words), []),
        (" ".join(words) + "#####", []),
        (" ".join(words[1:]), ["few_words"]),
        (None, ["few_words"]),
        (" ".join(words * 2), ["repeated_phrases"]),
        (" ".join(words) + "a" * 500, ["word_length"]),
        (" ".join(words) + "######", ["symbols"]),
        (" ".join(words) + "!" * 13, ["exclamations"]),
        (" ".join(words) + "1" * 200, ["few_letters"]),
        (" ".join(generate_words(1, 50)), ["few_stop_words"]),
        ("\n".join(f"{line}\nMenu" for line in lines), ["repeated_lines"]),
        ("\n".join(f" • {line}" for line in lines), ["bullet_lines"]),
        ("\n".join(f"{line}... " for line in lines), ["cut_off_lines"]),
    ]
    result = evaluate_quality(table(spark, [(0, text) for text, _ in cases]))
    assert collect_rows(result, "failed_rules kept") == [
        (rules, not rules) for _, rules in cases
    ]


def test_custom_rules_override_defaults(spark):
    docs_df = table(spark, [(1, "a b"), (2, "a b c")])
    result = evaluate_quality(docs_df, [QualityRule("long", "n_words", at_most=2)])
    assert_rows_equal(result, "doc_id kept", [(1, True), (2, False)])
    assert evaluate_quality(docs_df, []).where("kept").count() == 2
    with pytest.raises(ValueError, match="unknown measure"):
        evaluate_quality(docs_df, [QualityRule("typo", "n_word")])


def test_sample_documents_match_reference_sql_and_labels(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    result = queries.quality_verdicts(spark, data_dir)
    assert_matches_reference_sql(result, data_dir, "base_quality_measures")
    labelled_df = result.where("n_words >= 50").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_quality_filter_runs_in_one_pass_without_shuffles_or_python_udfs(
    spark, sample_data
):
    filtered_df = queries.quality_verdicts(spark, sample_data / "sf0.001").where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("sort_array(") == 1
