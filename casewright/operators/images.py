"""Relocate produced page images to replacement files and validate their production listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import is_true
from casewright.functions.text import file_extension
from casewright.functions.xml import extract_production_id
from casewright.primitives.edits import build_cell_edits
from casewright.primitives.skew import id_block, with_group_aggregates
from casewright.settings import PRODUCED_IMAGE
from casewright.sources.schemas import FILE_KEY, WORKSPACE

# A file is updated only if its guid still matches the one recorded in the manifest.
MANIFEST_KEY = [*FILE_KEY, "guid"]


def build_image_manifest(
    files: DataFrame, listings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the produced images of the given documents, with their production and Bates number.

    An image is included if the production in its ``details`` lists it for the same document.
    """
    doc_keys = documents.select(WORKSPACE, F.col("artifact_id").alias("doc_id"))
    pages = listings.join(doc_keys, [WORKSPACE, "doc_id"], "left_semi")
    # Use a filter rather than a join key so that details are parsed only for the selected pages.
    matches_production = is_true(
        extract_production_id("details") == F.col("production_id")
    )
    return (
        files.filter(F.col("file_type") == PRODUCED_IMAGE)
        .join(pages, [*FILE_KEY, "doc_id"])
        .filter(matches_production)
        .withColumnRenamed("file_location", "original_location")
    )


def with_new_locations(manifest: DataFrame, prefix: str) -> DataFrame:
    """Add ``new_location``: ``<prefix>/<workspace>/<production>/<Bates number><extension>``."""
    file_name = F.concat_ws("", "bates", file_extension("file_name"))
    folders = [F.lit(prefix.rstrip("/")), WORKSPACE, "production_id"]
    return manifest.withColumn("new_location", F.concat_ws("/", *folders, file_name))


def with_path_counts(manifest: DataFrame) -> DataFrame:
    """Add ``path_uses``: how many images would share the path on a case-insensitive file system."""
    return with_group_aggregates(
        manifest.withColumn("path", F.lower("new_location")),
        ["path"],
        {"path_uses": F.count("*")},
        spread_by=id_block("file_id"),
    ).drop("path")


def count_extensions(manifest: DataFrame) -> DataFrame:
    """Count the required replacement files by extension."""
    extension = file_extension("file_name").alias("extension")
    return manifest.groupBy(extension).agg(F.count("*").alias("file_count"))


def build_relocation_edits(manifest: DataFrame) -> DataFrame:
    """Build edits that point each file in the manifest to its ``new_location``."""
    changes = {"file_location": ("original_location", "new_location")}
    return build_cell_edits(manifest.dropna(subset=MANIFEST_KEY), MANIFEST_KEY, changes)


def build_relocation_revert_edits(manifest: DataFrame) -> DataFrame:
    """Build edits that restore ``original_location`` for files still at their ``new_location``."""
    changes = {"file_location": ("new_location", "original_location")}
    return build_cell_edits(manifest.dropna(subset=MANIFEST_KEY), MANIFEST_KEY, changes)


def find_listing_mismatches(files: DataFrame, listings: DataFrame) -> DataFrame:
    """Find listings that do not match their file, and produced images with no listing."""
    file_info = files.select(
        *FILE_KEY, F.struct("doc_id", "file_type").alias("file"), "details"
    )
    named_production_id = extract_production_id("details").alias("named_production_id")
    problem = (
        F.when(F.col("file").isNull(), "missing_file")
        .when(~is_true(F.col("file.doc_id") == F.col("doc_id")), "wrong_document")
        .when(~is_true(F.col("file.file_type") == PRODUCED_IMAGE), "wrong_type")
        .when(F.col("named_production_id").isNull(), "unreadable_details")
        .when(
            F.col("named_production_id") != F.col("production_id"), "other_production"
        )
    )
    invalid_listings = (
        listings.join(
            file_info.select(*FILE_KEY, "file", named_production_id), FILE_KEY, "left"
        )
        .select(
            *FILE_KEY, "production_id", problem.alias("problem"), "named_production_id"
        )
        .dropna(subset=["problem"])
    )
    unlisted_files = (
        files.filter(F.col("file_type") == PRODUCED_IMAGE)
        .join(listings.select(*FILE_KEY), FILE_KEY, "left_anti")
        .select(*FILE_KEY, F.lit("unlisted_file").alias("problem"), named_production_id)
    )
    return invalid_listings.unionByName(unlisted_files, allowMissingColumns=True)
