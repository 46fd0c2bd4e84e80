"""Tests that run the pipeline stages in order on sample documents with injected test cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from casewright.llm.tables import DOCUMENT_COLUMNS, read_table
from tests.helpers import collect_rows, read_rows
from tests.llm.helpers import table, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(sample_data):
    return sample_data / "sf0.01"


def test_each_stage_removes_expected_content(spark, folder, tmp_path):
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_rows(folder, "labels")
    }

    def get_english_excerpts(label):
        rows = [row for row in read_rows(folder, "documents") if row["lang"] == "en"]
        word_lists = [
            row["text"].split() for row in rows if labels.get(row["doc_id"]) == label
        ]
        return [" ".join(words[20:220]) for words in word_lists if len(words) > 250]

    (first, second, third, *_), toxic_text = (
        get_english_excerpts((1, 0)),
        get_english_excerpts((1, 1))[0],
    )
    rows = [(1, first), (1, first), (2, toxic_text), (3, None), (4, "")]
    rows += [(5, "совсем другой язык " * 9)]
    rows += [(6, f"{first} and"), (7, f"{second}\n{first[:600]}"), (None, third)]
    docs_df = table(spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA)
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        result = stage(spark, with_conflicting_columns(docs_df, "score"), folder)
        result.write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_rows(docs_df.orderBy("doc_id"), "doc_id")
        ]
    assert doc_ids_by_stage == {
        "toxicity": [None, 1, 1, 3, 4, 5, 6, 7],
        "language_id": [None, 1, 1, 6, 7],
        "near_dedup": [None, 1, 7],
        "substring_dedup": [None, 1, 7],
        "packing": [None, 1, 7],
    }
    trimmed_doc = (
        spark.read.parquet(f"{tmp_path}/substring_dedup").filter("doc_id = 7").first()
    )
    assert (
        trimmed_doc.text.startswith(second)
        and trimmed_doc.n_chars == len(trimmed_doc.text) < len(second) + 250
    )


def test_run_retains_non_toxic_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    docs_df = read_table(spark, folder, "documents")
    deduplicated_df = docs_df.groupBy("text").min("doc_id").toDF("text", "doc_id")
    labelled_df = deduplicated_df.join(read_table(spark, folder, "labels"), "doc_id")
    joined_df = labelled_df.join(packed_df.filter("piece = 0"), "doc_id", "left")
    outcomes_df = joined_df.selectExpr("toxic", "int(piece <=> 0) AS kept")
    retention_rates = dict(outcomes_df.groupBy("toxic").avg("kept").collect())
    assert retention_rates[0] > 0.95 and retention_rates[1] < 0.15


def test_run_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pa.Table.from_pylist([], pq.read_schema(folder / name)), tmp_path / name
        )
    assert corpus_pipeline.run(spark, tmp_path).isEmpty()
