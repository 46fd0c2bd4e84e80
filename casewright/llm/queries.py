"""Queries that run each corpus operator with production settings on a folder of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.llm import (
    bpe,
    language,
    packing,
    quality,
    search,
    sharding,
    toxicity,
    warc,
)
from casewright.llm.frames import sanitize_text
from casewright.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from casewright.llm.repeats import remove_repeats
from casewright.llm.tables import Folder, read_table
from casewright.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3


def is_held_out() -> Column:
    """Return true for the 25% of documents held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, sf_dir: Folder) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    docs = read_table(spark, sf_dir, "documents")
    return toxicity.train_toxicity(toxicity.attach_labels(docs, train_labels))


def near_duplicate_groups(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 85% five-word shingle similarity."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(threshold=0.85, shingle_words=5))


def toxicity_scores(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, sf_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, bpe.Vocabulary.load(), SEQUENCE_TOKENS, separator_id=0
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_round_trip(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, sf_dir, "documents"), bpe.Vocabulary.load()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeats(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Deduplicate lines and passages, returning each document's cleaned text and removed spans."""
    deduped_df = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduped_df.select(
        "doc_id", "text", removed_chars.alias("removed_chars"), "removed"
    )


def quality_verdicts(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Return each document's quality measures, failed rules and ``kept`` flag."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *quality.MEASURES[:5],
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *quality.MEASURES[5:],
    )


def shuffled_shards(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Return each document's position, size and checksum in 24 shuffled shards of equal row count."""
    sharded_df = sharding.assign_shards(
        read_table(spark, sf_dir, "documents"), shards=24
    )
    return sharded_df.select(
        "doc_id",
        (F.octet_length(sanitize_text("text")).cast("long") + 8).alias("size"),
        F.crc32(sanitize_text("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def archived_pages(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, sf_dir, "pages"), archive_path)
    return warc.resolve_revisits(warc.read_warc(spark, archive_path)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
        "problem",
    )


def nearest_vectors(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Return the top 5 inner-product matches for every 50th embedding, quantized to steps of 1/256."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", 256).alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def page_languages(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Identify page languages from text, markup and URL, using a model trained on the documents."""
    return language.identify_languages(
        read_table(spark, sf_dir, "pages"),
        language.train_language_model(read_table(spark, sf_dir, "documents")),
        keys=["page_id"],
        text=language.extract_visible_text("html"),
        address="url",
        declared=language.extract_declared_language("html"),
    )
