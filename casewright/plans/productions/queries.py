"""Production jobs and quality checks over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.operators import bates, images, productions
from casewright.operators.tags import PRIVILEGED, RESPONSIVE, Tag
from casewright.plans.productions import jobs
from casewright.plans.productions.jobs import DOCUMENTS, FILES, LISTINGS
from casewright.primitives.merge import flag_members
from casewright.settings import REPLACEMENT_PREFIX, REPLACEMENT_TAG
from casewright.sources.schemas import ARTIFACT_KEY, FILE_KEY, PRODUCTION_KEY
from casewright.sources.tables import Source, open_tables
from casewright.sources.warehouse import Warehouse


def next_production_numbering(
    spark: SparkSession,
    source: Source,
    responsive: Tag = RESPONSIVE,
    privileged: Tag = PRIVILEGED,
) -> DataFrame:
    """Assemble each workspace's next production and return its proposed page numbers."""
    snapshot = jobs.assemble_next_production(
        Warehouse.trial(spark, source), responsive, privileged
    )
    return snapshot[jobs.NEXT_PRODUCTION]


def production_family_links(spark: SparkSession, source: Source) -> DataFrame:
    """Populate the parent and child Bates fields for each workspace's latest production."""
    snapshot = jobs.link_production_families(Warehouse.trial(spark, source))
    linked_listings = snapshot[LISTINGS].join(
        snapshot[jobs.LINKED_PRODUCTIONS], PRODUCTION_KEY, "left_semi"
    )
    produced_documents = linked_listings.withColumnRenamed("doc_id", "artifact_id")
    flagged_documents = flag_members(
        snapshot[DOCUMENTS], produced_documents, ARTIFACT_KEY, "in_scope"
    )
    return flagged_documents.select(
        *ARTIFACT_KEY, "in_scope", "parent_bates", "child_bates"
    )


def production_index_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export each production's document index with pages, family links, dates and custodians."""
    return jobs.export_production_index(Warehouse.trial(spark, source))[
        jobs.PRODUCTION_INDEX
    ]


def production_list(spark: SparkSession, source: Source) -> DataFrame:
    """List every workspace's productions by name, with their sizes."""
    tables = open_tables(spark, source)
    return productions.production_list(tables["case_artifacts"], tables[LISTINGS])


def family_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each production's documents with their family key and parent flag."""
    tables = open_tables(spark, source)
    produced_documents = productions.get_produced_documents(
        tables[DOCUMENTS], tables[LISTINGS]
    )
    return produced_documents.select(
        *PRODUCTION_KEY, "artifact_id", "begin_bates", "family_key", "is_parent"
    )


def production_families(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each production's families: parents, attachments and the child Bates list."""
    tables = open_tables(spark, source)
    produced_documents = productions.get_produced_documents(
        tables[DOCUMENTS], tables[LISTINGS]
    )
    return productions.production_families(produced_documents)


def incomplete_produced_families(spark: SparkSession, source: Source) -> DataFrame:
    """Find families that are only partially included in a production."""
    tables = open_tables(spark, source)
    return productions.find_incomplete_families(tables[DOCUMENTS], tables[LISTINGS])


def production_page_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find produced documents whose pages do not match their image count or Bates labels."""
    tables = open_tables(spark, source)
    return productions.find_page_mismatches(tables[DOCUMENTS], tables[LISTINGS])


def production_file_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile production listings with the produced image files and their XML details."""
    tables = open_tables(spark, source)
    return images.find_listing_mismatches(tables[FILES], tables[LISTINGS])


def bates_field_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find the candidate fields for each of the six Bates columns in every workspace."""
    return bates.find_field_candidates(open_tables(spark, source)["case_artifacts"])


def bates_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each workspace's sequence of produced Bates numbers."""
    return bates.find_sequence_gaps(open_tables(spark, source)[LISTINGS])


def bates_range_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of documents with overlapping Bates ranges."""
    return bates.find_range_overlaps(open_tables(spark, source)[DOCUMENTS])


def image_extensions(
    spark: SparkSession, source: Source, tag: Tag = REPLACEMENT_TAG
) -> DataFrame:
    """List the file extensions that replacement images must have, without changing locations."""
    return images.count_extensions(
        jobs.get_tagged_images(open_tables(spark, source), tag)
    )


def image_manifest(
    spark: SparkSession,
    source: Source,
    tag: Tag = REPLACEMENT_TAG,
    prefix: str = REPLACEMENT_PREFIX,
) -> DataFrame:
    """List the images to replace with old and new locations, and counts to spot path collisions."""
    snapshot = jobs.plan_image_relocation(Warehouse.trial(spark, source), tag, prefix)
    return images.with_path_counts(snapshot[jobs.IMAGE_MANIFEST]).select(
        *images.MANIFEST_KEY,
        "doc_id",
        "production_id",
        "bates",
        "original_location",
        "new_location",
        "path_uses",
    )


def produced_image_relocation(
    spark: SparkSession,
    source: Source,
    tag: Tag = REPLACEMENT_TAG,
    prefix: str = REPLACEMENT_PREFIX,
) -> DataFrame:
    """Relocate tagged documents' produced images and return all files with a ``moved`` flag."""
    snapshot = jobs.relocate_images(Warehouse.trial(spark, source), tag, prefix)
    files = snapshot[FILES].select(*images.MANIFEST_KEY, "file_location")
    return flag_members(
        files, snapshot[jobs.IMAGE_MANIFEST], images.MANIFEST_KEY, "moved"
    )


def image_relocation_revert(
    spark: SparkSession,
    source: Source,
    tag: Tag = REPLACEMENT_TAG,
    prefix: str = REPLACEMENT_PREFIX,
) -> DataFrame:
    """Relocate images, roll back using the saved manifest, and flag the reverted files."""
    warehouse = Warehouse.trial(spark, source)
    relocation = jobs.relocate_images(warehouse, tag, prefix)
    snapshot = jobs.revert_image_relocation(warehouse, relocation.run_id)
    files_before_revert = relocation[FILES].select(
        *FILE_KEY, F.col("file_location").alias("relocated_to")
    )
    is_reverted = (~F.equal_null("file_location", "relocated_to")).alias("reverted")
    joined = snapshot[FILES].join(files_before_revert, FILE_KEY)
    return joined.select(*images.MANIFEST_KEY, "file_location", is_reverted)
