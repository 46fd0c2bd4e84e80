"""Tests for production family linking, index export and image relocation."""

import csv
from pathlib import Path

import pytest

from casewright import BatesColumns
from casewright.plans.productions import jobs, queries
from casewright.plans.productions.jobs import DOCUMENTS, FILES, LISTINGS
from casewright.sources.warehouse import edits_of
from tests.helpers import (
    assert_rows_equal,
    assert_dataframes_equal,
    make_records,
    stop_before_saving,
    write_rows,
)

LINKS = [
    (1, None, "B10;b2"),
    (2, "b1 ", None),
    (3, "B1", None),
    (4, "stale", "stale"),
    (5, None, None),
    (6, "B5", None),
    (7, None, None),
    (8, "B1", None),
    (9, None, None),
]


@pytest.fixture
def produced(warehouse_with):
    """Return a warehouse with document 4 only in production 1 and all others only in production 2."""
    return warehouse_with(
        case_documents=make_records(
            "artifact_id begin_bates begin_attach",
            (1, "B1", "B1"),
            (2, "b2", "b1 "),
            (3, "B10", "B1"),
            (4, "B3", "B1"),
            (5, "B4", "B4"),
            (6, "B6", "B5"),
            (7, "B7", None),
            (8, None, "B1"),
            (9, None, "B4"),
            parent_bates="stale",
            child_bates="stale",
        ),
        production_files=make_records(
            "file_id doc_id production_id",
            *[(doc_id, doc_id, 1 if doc_id == 4 else 2) for doc_id in range(1, 10)],
            (10, 2, 2),
        ),
    )


def test_family_linking_is_restartable_and_idempotent(produced):
    original_df = produced.source[DOCUMENTS]
    with stop_before_saving(edits_of(DOCUMENTS)):
        jobs.link_production_families(produced, run_id="link")
    assert_dataframes_equal(produced.current()[DOCUMENTS], original_df)

    linked_df = jobs.link_production_families(produced, run_id="link")[DOCUMENTS]
    assert_rows_equal(linked_df, "artifact_id parent_bates child_bates", LINKS)
    assert_dataframes_equal(
        *[df.drop("parent_bates", "child_bates") for df in (linked_df, original_df)]
    )
    assert_dataframes_equal(
        jobs.link_production_families(produced)[DOCUMENTS], linked_df
    )


def test_family_linking_with_selected_production_and_custom_columns(produced):
    renames = {"begin_bates": "first_page", "parent_bates": "parent_id"}
    produced.publish(
        {DOCUMENTS: produced.source[DOCUMENTS].withColumnsRenamed(renames)}
    )
    with pytest.raises(ValueError, match="no column begin_bates, parent_bates"):
        jobs.link_production_families(produced)
    columns = BatesColumns(begin="first_page", parent="parent_id")
    with pytest.raises(ValueError, match="more than one production"):
        jobs.link_production_families(produced, produced.source[LISTINGS], columns)

    snapshot = jobs.link_production_families(produced, {1: 1}, columns)
    assert_rows_equal(snapshot[edits_of(DOCUMENTS)], "artifact_id", [(4,)])
    assert not snapshot.wrote(DOCUMENTS)
    changed_df = snapshot[DOCUMENTS].filter("NOT parent_id <=> 'stale'")
    assert_rows_equal(
        changed_df, "artifact_id parent_id child_bates", [(4, "B1", None)]
    )


def test_index_export_is_partitioned_by_production_and_sorted_by_bates(
    produced, like_a_cluster
):
    export_dir = Path(
        jobs.export_production_index(produced).export_path(jobs.INDEX_LOAD_FILE)
    )

    def read_exported_rows(production_id):
        volumes = sorted(
            export_dir.glob(f"workspace=1/production={production_id}/part-*")
        )
        volume_lines = [volume.read_text().splitlines() for volume in volumes]
        return [
            row
            for lines in volume_lines
            for row in csv.DictReader(lines, delimiter="|", quotechar="^")
        ]

    assert [
        (row["production_id"], row["begin_bates"]) for row in read_exported_rows(1)
    ] == [("1", "B3")]
    latest_rows = read_exported_rows(2)
    assert [row["begin_bates"] for row in latest_rows] == [
        "",
        "",
        "B1",
        "b2",
        "B4",
        "B6",
        "B7",
        "B10",
    ]
    assert (latest_rows[2]["attachment_count"], latest_rows[3]["page_count"]) == (
        "3",
        "2",
    )


def test_index_preserves_null_keys_duplicate_documents_and_shared_bates_numbers(
    spark, tables_with
):
    custodians = [{"full_name": name} for name in ("bo", None, "Al", "bo")]
    tables = tables_with(
        case_documents=make_records(
            "artifact_id begin_bates begin_attach custodians",
            (1, "B1", "b1 ", custodians),
            (2, "b1", "B1", []),
            *[(3, "B2", "B1", [None])] * 2,
            (4, None, None, None),
            (5, "", " ", None),
        ),
        production_files=make_records(
            "production_id doc_id",
            *[(7, doc_id) for doc_id in (1, 1, 2, 3, 4, 5, 99, None)],
            *[(8, 1), (None, 1), (None, 3)],
        ),
    )
    assert_rows_equal(
        queries.production_index_export(spark, tables),
        "production_id artifact_id page_count parent_bates attachment_count custodian_list",
        [
            (7, 1, 2, None, 2, "Al; bo; bo"),
            (7, 2, 1, None, 2, None),
            *[(7, 3, 1, "B1", 0, None)] * 2,
            (7, 4, 1, None, 0, None),
            (7, 5, 1, None, 0, None),
            (8, 1, 1, None, 0, "Al; bo; bo"),
            (None, 1, 1, None, 0, "Al; bo; bo"),
            *[(None, 3, 1, "B1", 0, None)] * 2,
        ],
    )


@pytest.fixture
def imaged(warehouse_with):
    production_7_xml = "<productionid>7</productionid>"
    return warehouse_with(
        case_artifacts=make_records(
            "artifact_id", (1,), (2,), kind="choice", artifact_name="REDO "
        ),
        case_documents=make_records(
            "artifact_id choice_ids", (10, [1, 2, 1]), (11, [3])
        ),
        case_files=make_records(
            "file_id guid doc_id file_name file_type details",
            (1, "g1", 10, "a.b.TIF", 3, production_7_xml),
            (2, "g2", 10, "dotless", 3, production_7_xml),
            (3, None, 10, "c.tif", 3, production_7_xml),
            (4, "g4", 10, "d.tif", 1, production_7_xml),
            (5, "g5", 10, "e.tif", 3, "<productionid>8</productionid>"),
            (6, "g6", 11, "f.tif", 3, production_7_xml),
            file_location="old",
        ),
        production_files=make_records(
            "file_id doc_id bates",
            (1, 10, "P1"),
            (2, 10, None),
            (3, 10, "p1"),
            (4, 10, "P4"),
            (5, 10, "P5"),
            (6, 11, "P6"),
            production_id=7,
        ),
    )


def test_manifest_reports_path_collisions(spark, imaged):
    manifest_df = queries.image_manifest(spark, imaged.source, "Redo", "/new/")
    expected = [
        (1, "/new/1/7/P1.tif", 2),
        (2, "/new/1/7/", 1),
        (3, "/new/1/7/p1.tif", 2),
    ]
    assert_rows_equal(manifest_df, "file_id new_location path_uses", expected)


def test_relocation_is_idempotent_and_reversible(imaged):
    snapshot = jobs.relocate_images(imaged, "Redo", "/new", run_id="move")
    changed_df = snapshot[FILES].filter("file_location <> 'old'")
    assert_rows_equal(
        changed_df, "file_id file_location", [(1, "/new/1/7/P1.tif"), (2, "/new/1/7/")]
    )
    assert_rows_equal(snapshot[jobs.IMAGE_EXTENSIONS], "*", [(".tif", 2), ("", 1)])
    assert_dataframes_equal(
        jobs.relocate_images(imaged, "Redo", "/new")[FILES], snapshot[FILES]
    )
    assert_dataframes_equal(
        jobs.revert_image_relocation(imaged, "move")[FILES], imaged.source[FILES]
    )


def test_revert_preserves_later_relocations(imaged):
    jobs.relocate_images(imaged, "Redo", "/new", run_id="first")
    later_snapshot = jobs.relocate_images(imaged, "Redo", "/newer")
    assert_dataframes_equal(
        jobs.revert_image_relocation(imaged, "first", "undo")[FILES],
        later_snapshot[FILES],
    )
    with pytest.raises(ValueError, match="no image relocation"):
        jobs.revert_image_relocation(imaged, "undo")


@pytest.mark.parametrize(("production", "images"), [(7, 3), (8, 0)])
def test_relocation_can_be_filtered_by_production(imaged, production, images):
    snapshot = jobs.plan_image_relocation(
        imaged, "Redo", "/new", chosen={1: production}
    )
    assert snapshot[jobs.IMAGE_MANIFEST].count() == images


def test_relocation_skips_files_with_changed_guid(imaged):
    snapshot = jobs.relocate_images(imaged, "Redo", "/new")
    file_rows = make_records(
        "file_id guid", (1, "replaced"), (2, "g2"), (9, "new"), file_location="old"
    )
    write_rows(Path(imaged.source.path(FILES)), FILES, file_rows)
    assert_rows_equal(
        snapshot[FILES],
        "file_id file_location",
        [(1, "old"), (2, "/new/1/7/"), (9, "old")],
    )


def test_reverted_flag_is_set_only_for_restored_files(spark, imaged, monkeypatch):
    def get_reverted_files():
        return queries.image_relocation_revert(spark, imaged.source, "Redo").filter(
            "reverted"
        )

    assert_rows_equal(
        get_reverted_files(), "file_id file_location", [(1, "old"), (2, "old")]
    )
    monkeypatch.setattr(
        jobs, "revert_image_relocation", lambda warehouse, _: warehouse.current()
    )
    assert get_reverted_files().isEmpty()
