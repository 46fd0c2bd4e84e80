"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casewright.llm import near_duplicates, queries
from casewright.llm.chosen_path import (
    SIGNATURE_TOKENS,
    ForestConfig,
    compute_minhash_tokens,
)
from casewright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from casewright.llm.words import shingle_sets
from casewright.primitives import skew
from tests.helpers import assert_rows_equal
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    assert_matches_reference_sql,
    generate_words,
    table,
    with_conflicting_columns,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(texts, threshold):
    doc_shingles = list(map(shingles, texts))
    labels = np.arange(len(texts))
    for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2):
        if a and len(a & b) / len(a | b) >= threshold:
            min_label, max_label = sorted(labels[[i, j]])
            labels[labels == max_label] = min_label
    return [
        (doc_id, len(doc_shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels.tolist())
    ]


def replace_random_words(words, rng, num_edits):
    replacements = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            generate_words(rng.random(), num_edits),
        )
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def test_sample_documents_match_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    result = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_reference_sql(result, data_dir, "near_duplicate_groups")


def test_dense_clusters_chains_and_edge_cases_with_small_leaves_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(1)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 300)
    long_words = generate_words(3, 200_000)
    texts = [
        replace_random_words(base_words, rng, rng.randrange(6)) for _ in range(250)
    ]
    texts += [replace_random_words(text.split(), rng, 1) for text in texts[:60]]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 200, 7)]
    texts += [
        " ".join(generate_words("template", 40) + generate_words(("own", i), 30))
        for i in range(100)
    ]
    texts += [
        " ".join(generate_words("exactly at the threshold", count))
        for count in (21, 24, 28)
    ]
    texts += [
        " ".join(long_words),
        " ".join(long_words[9:]),
        " ".join(long_words[:100_000] + generate_words(4, 100_000)),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tb\r\n",
        "b a",
        "É",
        "é",
        "a b",
        "a",
        "a\0",
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(0.85, leaf_size=8, block_size=32)
    result = find_near_duplicates(table(spark, enumerate(texts)), config)
    assert_rows_equal(result, "*", brute_force_clusters(texts, 0.85))


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    row_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(df, *args):
        row_counts.append(df.count())
        return original_confirm(df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    base_text = " ".join(generate_words(1, 100))
    docs_df = table(
        spark, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(3000)]
    )
    result = find_near_duplicates(docs_df, SimilarityConfig(block_size=64))
    assert_rows_equal(result.groupBy("component_id").count(), "*", [(0, 3000)])
    assert sum(row_counts) < 2 * 3000


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (3, "b"),
        (None, "a"),
        (None, "a"),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows), "kept")
    )
    assert_rows_equal(
        deduplicated_df, "doc_id text", [(1, "a"), (None, "a"), (None, "a"), (4, None)]
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()


def test_signature_agreement_matches_independent_minhash_distribution():
    pairs = [
        (generate_words(seed, 104), generate_words(seed, 84)) for seed in range(1500)
    ]
    texts = pa.array([" ".join(words) for pair in pairs for words in pair])
    tokens = compute_minhash_tokens(shingle_sets(texts, 5))
    agreement = (tokens[::2] == tokens[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / SIGNATURE_TOKENS) ** 0.5, rel=0.1
    )


def test_higher_recall_requires_more_paths():
    low_recall, high_recall = (
        ForestConfig.for_recall(0.85, recall) for recall in (0.9, 0.99999)
    )
    assert (
        low_recall.trees * low_recall.fan_out < high_recall.trees * high_recall.fan_out
    )
    with pytest.raises(ValueError, match="recall"):
        ForestConfig.for_recall(0.85, 1)
