"""Small synthetic workspaces with random, low-cardinality column values.

Low cardinality makes edge cases common: duplicate numbers, cycles, timestamp ties and boundary
values.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from tests.helpers import GIB, at, edit

_DOCUMENT_NUMBERS = [
    None,
    "",
    " ",
    "A1",
    "a1 ",
    "A2",
    "A3",
    "a03",
    "A9",
    "A20",
    "A300",
    "B1",
    "7",
]
_TEXT_VALUES = [
    None,
    "",
    " ",
    "Active",
    "active ",
    "Deleted",
    "Processing Only",
    "TEMPLATE",
    "É^|\n",
]
_SIZES = [None, 0, 134_217_727, 134_217_728, GIB, 5 * GIB]
_BOUNDARY_TIMES = [
    at("03-10 02:30"),
    at("06-01"),
    at("06-15"),
    at("07-01"),
    at("07-02"),
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (-1e-6, 0, 5, 10.001, 600, 1800, 2400.001)
]
_TIMES = [boundary + offset for boundary in _BOUNDARY_TIMES for offset in _TIME_OFFSETS]
_DATES = [None] * 30 + _TIMES
_DOCUMENT_IDS = [*range(1, 13), 99]
_APPS = [
    None,
    [None],
    [{"app": app, "installed": True} for app in ("Processing", "TRANSLATE")],
]
_CHOICES = {
    21: "Privileged",
    22: "Replace Images",
    23: "replace images ",
    24: "Responsive",
}
_PRODUCTION_IDS = [31, 32, 33]
_EDITS = [
    edit(7, 21),
    edit(7, 22, -21),
    edit(7, -22, 22),
    edit(8, -21),
    edit(8, 24, 21),
    edit(7),
]


def _generate_rows(
    rng: random.Random, key: str, keys: range | list, **choices: list
) -> list[dict]:
    """Generate one row per key, sampling every other column from its ``choices``."""
    return [
        {
            key: value,
            **{column: rng.choice(values) for column, values in choices.items()},
        }
        for value in keys
    ]


def _generate_billing_tables(
    rng: random.Random, workspace_id: int
) -> dict[str, list[dict]]:
    def generate_optional_row(**choices: list) -> list[dict]:
        return _generate_rows(
            rng, "workspace_id", [workspace_id] * (rng.random() < 0.8), **choices
        )

    text_columns = (
        "workspace_name",
        "client_number",
        "client_name",
        "matter_number",
        "status",
    )
    text_choices = dict.fromkeys(text_columns, _TEXT_VALUES)
    months = rng.sample(
        [date(2024, month, 1) for month in (3, 5, 6, 7)], rng.randrange(4)
    )
    return {
        "workspace_directory": generate_optional_row(
            **text_choices, keywords=_TEXT_VALUES, applications=_APPS
        ),
        "billing_registry": generate_optional_row(
            **text_choices, close_request=[None, "delete", "archive", "Delete"]
        ),
        "billing_ledger": _generate_rows(
            rng, "billing_month", months, archive_gb=[None, Decimal(0)]
        ),
        "storage_stats": _generate_rows(
            rng,
            "ts",
            rng.choices(_TIMES, k=12),
            loaded_at=_TIMES,
            billable_bytes=_SIZES,
            linked_bytes=_SIZES,
            is_repository=[None, False, True],
        ),
        "catalog_objects": _generate_rows(
            rng,
            "object_id",
            range(workspace_id * 10, workspace_id * 10 + rng.randrange(4)),
            kind=["workspace", "workspace", "client"],
            status_code_id=[None, 0, 5],
            **dict.fromkeys(("object_name", "team"), _TEXT_VALUES),
            ref_number=[None, "active"],
        ),
    }


def _generate_case_tables(rng: random.Random) -> dict[str, list[dict]]:
    number_columns = (
        "control_number",
        "family_group",
        "begin_bates",
        "end_bates",
        "begin_attach",
    )
    custodians = [
        {"full_name": name, "admin_tag": tag}
        for name in _TEXT_VALUES[:5]
        for tag in _TEXT_VALUES[:5]
    ]
    payloads = [
        None,
        *_EDITS,
        *(first + second for first in _EDITS[:3] for second in _EDITS[:3]),
    ]
    choice_rows = [
        {"artifact_id": choice_id, "kind": "choice", "artifact_name": name}
        for choice_id, name in _CHOICES.items()
    ]
    artifact_values = {
        "kind": ["production"] * 3 + ["term"],
        "artifact_name": _TEXT_VALUES,
        "created_on": _TIMES,
    }
    return {
        "case_artifacts": choice_rows
        + _generate_rows(rng, "artifact_id", _PRODUCTION_IDS, **artifact_values),
        "case_documents": _generate_rows(
            rng,
            "artifact_id",
            _DOCUMENT_IDS[:-1],
            **dict.fromkeys(number_columns, _DOCUMENT_NUMBERS),
            **dict.fromkeys(("sent_at", "created_at", "primary_at", "sort_at"), _DATES),
            **dict.fromkeys(("image_count", "processing_file_id"), [None, 0, 1, 2]),
            choice_ids=[None, [], [22], [22, 23, None], [24, 24]],
            custodians=[
                None,
                [None],
                *(rng.choices(custodians, k=size) for size in range(4)),
            ],
        ),
        "case_files": _generate_rows(
            rng,
            "file_id",
            range(18),
            guid=[None, "g", "g"],
            doc_id=[None, 1, 1, 2],
            file_name=[None, "a", "a.", "a.b.TIF"],
            file_type=[None, 0, 3, 3, 3],
            details=[
                None,
                *(
                    f"<productionid>{production_id}</productionid>"
                    for production_id in _PRODUCTION_IDS
                ),
            ],
        ),
        "production_files": _generate_rows(
            rng,
            "file_id",
            range(2, 30),
            production_id=_PRODUCTION_IDS,
            doc_id=[None, 1, 1, 1, *_DOCUMENT_IDS],
            bates=_DOCUMENT_NUMBERS,
        ),
        "term_links": _generate_rows(
            rng,
            "doc_id",
            rng.choices(_DOCUMENT_IDS, k=20),
            report_id=[1, 2],
            term_id=[21, 31, 32, 99],
        ),
        "audit_records": _generate_rows(
            rng,
            "audit_id",
            range(60),
            artifact_id=[None, 1, 1, 2, 99],
            user_id=[None, 1, 1, 2],
            action_code=[1, 3, 4, 4, 13],
            ts=_TIMES,
            loaded_at=_TIMES,
            details=payloads,
        ),
    }


def generate_random_workspaces(
    rng: random.Random, count: int = 80
) -> dict[str, list[dict]]:
    """Generate rows for workspaces 1 to ``count``, keyed by table name."""
    tables = defaultdict(list)
    for workspace_id in range(1, count + 1):
        for table, rows in (
            _generate_billing_tables(rng, workspace_id) | _generate_case_tables(rng)
        ).items():
            tables[table] += [{**row, "workspace_id": workspace_id} for row in rows]
    return tables
