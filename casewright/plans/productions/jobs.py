"""Jobs that assemble productions, link their families, export indexes and relocate images."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.functions.documents import bates_number, bates_prefix
from casewright.operators import assembly, images, productions, tags
from casewright.operators.tags import PRIVILEGED, RESPONSIVE, Tag
from casewright.primitives.skew import id_block, filter_by_keys
from casewright.settings import BatesColumns
from casewright.sources.load_files import write_load_file
from casewright.sources.schemas import PRODUCTION_KEY, WORKSPACE
from casewright.sources.tables import Tables, WorkspaceTables
from casewright.sources.warehouse import Run, Snapshot, Warehouse, edits_of

DOCUMENTS = "case_documents"
FILES = "case_files"
LISTINGS = "production_files"
RESPONSIVE_FAMILIES = "responsive_families"
NEXT_PRODUCTION = "next_production"
PRIVILEGE_LOG = "privilege_log"
LINKED_PRODUCTIONS = "linked_productions"
PRODUCTION_INDEX = "production_index"
INDEX_LOAD_FILE = "production_index_load_file"
IMAGE_MANIFEST = "image_manifest"
IMAGE_EXTENSIONS = "image_extensions"

# A DataFrame of workspace and production ids, or a mapping from workspace id to production id.
ProductionSelection = DataFrame | Mapping[int, int]


def _to_production_ids_df(
    spark: SparkSession, chosen: ProductionSelection
) -> DataFrame:
    if isinstance(chosen, DataFrame):
        return chosen.select(*PRODUCTION_KEY)
    return spark.createDataFrame(
        list(chosen.items()), "workspace_id long, production_id long"
    )


def _restrict_to_selected_workspaces(
    tables: Tables, chosen: ProductionSelection | None
) -> Tables:
    return WorkspaceTables(tables, chosen) if isinstance(chosen, Mapping) else tables


def _require_one_per_workspace(production_ids: DataFrame) -> DataFrame:
    distinct_ids = production_ids.distinct()
    conflict_row = distinct_ids.groupBy(WORKSPACE).count().filter("count > 1").first()
    if conflict_row:
        raise ValueError(
            f"more than one production was chosen in workspace {conflict_row[WORKSPACE]}"
        )
    return distinct_ids


def assemble_next_production(
    warehouse: Warehouse,
    responsive: Tag = RESPONSIVE,
    privileged: Tag = PRIVILEGED,
    run_id: str | None = None,
) -> Snapshot:
    """Assemble and number each workspace's next production from responsive document families.

    Previously produced documents are excluded, and privileged ones are written to ``PRIVILEGE_LOG``
    instead. Page ranges are saved as ``NEXT_PRODUCTION``; stored Bates numbers are not modified.
    The families are saved first, so the log and the production stay consistent after a restart.
    """
    run = warehouse.begin(run_id, responsive=responsive, privileged=privileged)
    documents = run.base[DOCUMENTS]
    listings = run.base[LISTINGS]
    filter_by_tag = partial(
        tags.tagged_documents, documents, run.base["case_artifacts"]
    )
    families = run.save(
        RESPONSIVE_FAMILIES,
        assembly.find_responsive_families(
            documents, filter_by_tag(responsive), filter_by_tag(privileged), listings
        ),
    )
    run.save_all(
        {
            NEXT_PRODUCTION: assembly.assign_page_numbers(families, listings),
            PRIVILEGE_LOG: assembly.build_privilege_log(families),
        }
    )
    return run.publish()


def link_production_families(
    warehouse: Warehouse,
    chosen: ProductionSelection | None = None,
    columns: BatesColumns = BatesColumns(),
    run_id: str | None = None,
) -> Snapshot:
    """Populate the parent and child Bates fields of one production's documents per workspace.

    ``chosen`` pairs workspace ids with production ids and defaults to each workspace's latest
    production. Old values are replaced atomically. ``LINKED_PRODUCTIONS`` records the selection,
    and only the document fields that change are written.
    """
    run = warehouse.begin(run_id, chosen=chosen, columns=columns)
    tables = _restrict_to_selected_workspaces(run.base, chosen)
    documents = tables[DOCUMENTS]
    listings = tables[LISTINGS]
    missing_columns = [
        name for name in astuple(columns) if name not in documents.columns
    ]
    if missing_columns:
        raise ValueError(f"the documents have no column {', '.join(missing_columns)}")
    if chosen is None:
        chosen = productions.get_latest_productions(listings)
    else:
        chosen = _require_one_per_workspace(
            _to_production_ids_df(warehouse.spark, chosen)
        )
    selected_listings = filter_by_keys(
        listings, run.save(LINKED_PRODUCTIONS, chosen), id_block("file_id")
    )
    produced_documents = productions.get_produced_documents(
        documents, selected_listings, columns
    )
    run.edit(
        DOCUMENTS, productions.build_family_link_edits(produced_documents, columns)
    )
    return run.publish()


def export_production_index(
    warehouse: Warehouse, run_id: str | None = None
) -> Snapshot:
    """Save every production's document index and export it as a load file in Bates order.

    Output is partitioned as ``workspace=<id>/production=<id>``; each directory is ready to deliver.
    """
    run = warehouse.begin(run_id)
    index = productions.build_production_index(run.base[DOCUMENTS], run.base[LISTINGS])
    partition_columns = {
        "workspace": F.col(WORKSPACE),
        "production": F.col("production_id"),
    }
    sort_keys = {
        "prefix": bates_prefix("begin_bates"),
        "number": bates_number("begin_bates"),
    }
    # Precompute the sort keys as columns: sorting by expressions would parse two Bates labels per
    # comparison. Add them after repartitioning to keep them out of the shuffle.
    sorted_index = (
        run.save(PRODUCTION_INDEX, index)
        .repartitionByRange(
            *partition_columns.values(), *sort_keys.values(), "artifact_id"
        )
        .withColumns(partition_columns | sort_keys)
        .sortWithinPartitions(*partition_columns, *sort_keys, "artifact_id")
        .drop(*sort_keys)
    )
    run.export(
        INDEX_LOAD_FILE,
        partial(write_load_file, sorted_index, folders=list(partition_columns)),
    )
    return run.publish()


def get_tagged_images(
    tables: Tables, tag: Tag, chosen: ProductionSelection | None = None
) -> DataFrame:
    """Return the produced images of documents tagged ``tag``, limited to ``chosen`` if given."""
    tables = _restrict_to_selected_workspaces(tables, chosen)
    listings = tables[LISTINGS]
    if chosen is not None:
        production_ids = _to_production_ids_df(listings.sparkSession, chosen)
        listings = listings.join(production_ids, PRODUCTION_KEY, "left_semi")
    tagged_documents = tags.tagged_documents(
        tables[DOCUMENTS], tables["case_artifacts"], tag
    )
    return images.build_image_manifest(tables[FILES], listings, tagged_documents)


def _save_manifest(
    run: Run, tag: Tag, prefix: str, chosen: ProductionSelection | None
) -> DataFrame:
    manifest = images.with_new_locations(
        get_tagged_images(run.base, tag, chosen), prefix
    )
    return run.save(IMAGE_MANIFEST, manifest)


def plan_image_relocation(
    warehouse: Warehouse,
    tag: Tag,
    prefix: str,
    chosen: ProductionSelection | None = None,
    run_id: str | None = None,
) -> Snapshot:
    """Save the manifest that :func:`relocate_images` would apply, without updating any files."""
    run = warehouse.begin(run_id, tag=tag, prefix=prefix, chosen=chosen)
    _save_manifest(run, tag, prefix, chosen)
    return run.publish()


def relocate_images(
    warehouse: Warehouse,
    tag: Tag,
    prefix: str,
    chosen: ProductionSelection | None = None,
    run_id: str | None = None,
) -> Snapshot:
    """Update tagged documents' produced image locations to replacements named by Bates number.

    The manifest of original and new locations is saved first, and its file extension counts are
    saved as ``IMAGE_EXTENSIONS``. Only metadata is updated; no image files are moved.
    """
    run = warehouse.begin(run_id, tag=tag, prefix=prefix, chosen=chosen)
    manifest = _save_manifest(run, tag, prefix, chosen)
    run.side_by_side(
        partial(run.save, IMAGE_EXTENSIONS, images.count_extensions(manifest)),
        partial(run.edit, FILES, images.build_relocation_edits(manifest)),
    )
    return run.publish()


def revert_image_relocation(
    warehouse: Warehouse, relocation_id: str, run_id: str | None = None
) -> Snapshot:
    """Restore the original locations of the images relocated by run ``relocation_id``."""
    relocation = warehouse.published_by(relocation_id)
    if relocation is None or not all(
        map(relocation.wrote, [IMAGE_MANIFEST, edits_of(FILES)])
    ):
        raise ValueError(
            f"there is no image relocation {relocation_id!r} in {warehouse.root}"
        )
    run = warehouse.begin(run_id, relocation_id=relocation_id)
    run.edit(FILES, images.build_relocation_revert_edits(relocation[IMAGE_MANIFEST]))
    return run.publish()
