"""Tests for the toxicity classifier. The toxic terms used here are synthetic nonsense words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from casewright.llm import queries
from casewright.llm.ngrams import NgramExtractor, NgramConfig, count_by_class
from casewright.llm.tables import read_table
from casewright.llm.toxicity import attach_labels, score_toxicity, train_toxicity
from casewright.primitives import skew
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "text string, toxic int"


def generate_sentence(seed, *toxic_words):
    return " ".join(
        generate_words(seed, 20) + list(toxic_words) + generate_words((seed, 0), 20)
    )


def test_held_out_precision_and_recall(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id
    ]
    labelled_scores = scores[scores.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    true_positives = (labelled_scores.predicted & labelled_scores.toxic).sum()
    assert (
        true_positives / labelled_scores.predicted.sum() > 0.9
        and true_positives / labelled_scores.toxic.sum() > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    labels_df = read_table(spark, data_dir, "labels").withColumn(
        "held_out", queries.is_held_out()
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model, flipped_model = (
        queries.toxicity_model(spark, path) for path in (data_dir, tmp_path)
    )
    assert (baseline_model.buckets == flipped_model.buckets).all() and np.allclose(
        baseline_model.weights, flipped_model.weights
    )


def test_scores_unseen_word_variants_and_edge_case_rows(spark):
    examples = [
        (generate_sentence(n, f"zorgl{'aeiou'[n % 5]}x", "vrexq"), 1) for n in range(40)
    ]
    examples += [(generate_sentence(-n), 0) for n in range(1, 160)] + [
        (None, 0),
        ("", 0),
        ("vrexq", None),
    ]
    model = train_toxicity(
        with_conflicting_columns(table(spark, examples, EXAMPLES_SCHEMA), "features")
    )
    long_text = " ".join(generate_words("long", 100_000))
    texts = [
        None,
        "",
        generate_sentence("a"),
        generate_sentence("a"),
        generate_sentence("a", "ZORGLY", "Vrexqs"),
        long_text,
    ]
    docs_df = table(
        spark, [(None, text) for text in [*texts, long_text + " zorglax vrexq" * 500]]
    )
    scored_df = score_toxicity(with_conflicting_columns(docs_df, "score"), model)
    null, empty, clean, duplicate, toxic, long_clean, toxic_suffix = np.ravel(
        collect_rows(scored_df, "score")
    )
    assert (
        null == empty < 0.3
        and clean == duplicate < 0.3 < toxic
        and long_clean < 0.3 < toxic_suffix
    )
    assert_conflicting_columns_preserved(scored_df)
    assert score_toxicity(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("examples", "score"),
    [([], 0.1), ([("clean text", 0)], 0.05), ([(None, 0), ("", 1)], 1.1 / 3)],
)
def test_insufficient_training_data_falls_back_to_prior(spark, examples, score):
    model = train_toxicity(table(spark, examples, EXAMPLES_SCHEMA))
    assert score_toxicity(
        table(spark, [(1, "any")]), model
    ).first().score == pytest.approx(score)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_attach_labels_handles_null_duplicate_and_orphaned_labels(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    docs_df = with_conflicting_columns(
        table(spark, [(1, "a"), (2, "b"), (None, "c")]), "toxic"
    )
    labels_df = table(
        spark, [(1, 0), (1, 1), (2, None), (None, 1), (9, 1)], "doc_id long, toxic int"
    )
    assert_rows_equal(attach_labels(docs_df, labels_df), "text toxic", [("a", 1)])


def test_ngrams_respect_text_boundaries_and_are_fully_counted(spark):
    config = NgramConfig(2, 3, bits=20)
    ngram_counts = NgramExtractor(config).tally(pa.array(["Ab,  ab", "", "c"]))
    assert ngram_counts.bounds.tolist() == [0, 6, 6, 9]
    assert sorted(ngram_counts.counts[:6]) == [1, 2, 2, 2, 2, 2]
    examples_df = table(
        spark, [(0, "Ab,  ab"), (1, "c")] * 50, "label int, text string"
    ).repartition(4)
    for max_per_text, expected_totals in [
        (1, [300, 150]),
        (2, [550, 150]),
        (None, [550, 150]),
    ]:
        assert (
            count_by_class(examples_df, config, 2, max_per_text).sum(axis=1).tolist()
            == expected_totals
        )
