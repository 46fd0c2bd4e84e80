"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the folder of corpus tables used
to train the two classifiers. All but the last return the columns of ``documents``; other columns
are dropped. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.llm import language, packing
from casewright.llm.bpe import Vocabulary
from casewright.llm.frames import IntermediateTables
from casewright.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from casewright.llm.queries import SEQUENCE_TOKENS, TOXICITY_THRESHOLD, toxicity_model
from casewright.llm.repeats import remove_repeats
from casewright.llm.tables import DOCUMENT_COLUMNS, Folder, read_table
from casewright.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    scored_df = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).drop("score")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop documents that have no letters or are not confidently identified as a corpus language.

    ``source`` is used as the host and ``lang`` as the declared language. Either may be null.
    """
    model = language.train_language_model(read_table(spark, sf_dir, "documents"))
    df = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_by_language(df, model, address="source", declared="lang")


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID in each cluster.

    Repeated rows are reduced to one. Documents with no ID or no words are not clustered and are
    retained.
    """
    similarity_config = SimilarityConfig(threshold=0.8, shingle_words=5)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), similarity_config)


def cut_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Remove duplicate lines and passages, and drop documents left empty as a result.

    ``n_chars`` is recomputed for modified text. Other rows, including those with null or empty
    text, are unchanged.
    """
    is_unchanged = F.size("removed") == 0
    return (
        remove_repeats(docs.select(*DOCUMENT_COLUMNS))
        .filter(is_unchanged | (F.col("text") != ""))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop("removed")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence.

    Null or empty text produces a chunk containing a single separator token.
    """
    chunks_df = packing.tokenize_into_pieces(docs, Vocabulary.load(), SEQUENCE_TOKENS)
    return packing.pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is materialized as Parquet in the shared folder, so losing an executor
    recomputes only part of one stage. That output is deleted once the next stage is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = None
    for name, stage in STAGES:
        tables = IntermediateTables(spark, name)
        docs = tables.save(stage(spark, docs, sf_dir))
        if previous_tables:
            previous_tables.remove()
        previous_tables = tables
    return docs
