"""Tests for assembling the next production and assigning its page numbers."""

import pytest

from casewright.cli import main
from casewright.plans.productions import jobs
from tests.helpers import (
    append_rows,
    assert_rows_equal,
    make_records,
    stop_before_saving,
)

RESPONSIVE, PRIVILEGED, NAMESAKE = 101, 201, 202
DOCUMENT_COLUMNS = "artifact_id control_number family_group image_count choice_ids"
PAGE_RANGE_COLUMNS = "artifact_id begin_page end_page family_begin_page family_end_page"
EXPECTED_PAGE_RANGES = [
    (5, 41, 42, 41, 45),
    (2, 43, 45, 41, 45),
    (3, 46, 46, 46, 46),
    (9, 47, 47, 47, 47),
]


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(
        case_artifacts=make_records(
            "artifact_id kind artifact_name parent_id",
            (100, "field", "RESPONSIVENESS ", None),
            (RESPONSIVE, "choice", "responsive", 100),
            (200, "field", "Privilege", None),
            (PRIVILEGED, "choice", "Privileged", 200),
            (NAMESAKE, "choice", "Responsive", 200),
        ),
        case_documents=make_records(
            DOCUMENT_COLUMNS,
            (1, "D", None, 4, [RESPONSIVE]),
            (2, "A2", "a ", 3, None),
            (3, None, None, 0, [RESPONSIVE]),
            (4, None, None, 1, [PRIVILEGED]),
            (5, "A", " ", 2, []),
            (6, "A6", "A", 7, [RESPONSIVE, PRIVILEGED]),
            (7, "C", None, 1, [NAMESAKE]),
            (9, "D9", "D", None, None),
        ),
        production_files=make_records(
            "file_id doc_id bates",
            (1, 1, "X0007"),
            (2, 1, "y40 "),
            (3, 1, "X99a"),
            production_id=8,
        ),
    )


def test_numbers_families_after_last_delivered_page_and_logs_privileged_members(
    warehouse,
):
    with stop_before_saving(jobs.NEXT_PRODUCTION):
        jobs.assemble_next_production(warehouse, run_id="next")
    append_rows(
        warehouse.source,
        jobs.DOCUMENTS,
        make_records(DOCUMENT_COLUMNS, (0, "L", None, 1, [RESPONSIVE])),
    )
    snapshot = jobs.assemble_next_production(warehouse, run_id="next")
    assert_rows_equal(
        snapshot[jobs.NEXT_PRODUCTION], PAGE_RANGE_COLUMNS, EXPECTED_PAGE_RANGES
    )
    assert_rows_equal(
        snapshot[jobs.PRIVILEGE_LOG], "artifact_id delivered", [(6, False)]
    )
    assert not [name for name in snapshot.tables if name.startswith(jobs.DOCUMENTS)]


def test_cli_accepts_tags_by_name_or_per_workspace_id(spark, warehouse, tmp_path):
    responsive_ids = f"workspace_id=2,choice_id={NAMESAKE};workspace_id=1,field_id=100,choice_id={RESPONSIVE}"
    command = f"report next_production_numbering --data {warehouse.source.folder}"
    tag_args = [
        "--responsive",
        responsive_ids,
        "--privileged",
        "field_name=privilege,name=privileged",
    ]
    main([*command.split(), *tag_args, "--out", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), PAGE_RANGE_COLUMNS, EXPECTED_PAGE_RANGES
    )
