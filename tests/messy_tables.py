"""Generate a deliberately corrupted copy of the sample tables for testing.

Key columns are preserved. Any other value may be set to null, re-cased, padded, blanked or replaced
with a value from another row, and tables without a key get duplicate rows. Rows for randomly
generated workspaces are also added.
"""

from __future__ import annotations

import random
from pathlib import Path

from casewright.sources.schemas import SCHEMAS
from tests.crowded_workspaces import generate_random_workspaces
from tests.helpers import read_rows, write_tables

_PROTECTED_COLUMNS = {
    "workspace_directory": {"workspace_id"},
    "billing_registry": {"workspace_id"},
    "billing_ledger": {"workspace_id", "billing_month"},
    "storage_stats": {"workspace_id", "ts", "loaded_at"},
    "platform_users": {"user_id"},
    "catalog_objects": {"object_id", "kind"},
    "case_artifacts": {"workspace_id", "artifact_id", "kind"},
    "case_documents": {"workspace_id", "artifact_id"},
    "case_files": {"workspace_id", "file_id"},
    "production_files": {"workspace_id", "production_id", "file_id"},
    "term_links": {"workspace_id", "report_id", "doc_id", "term_id"},
    "audit_records": {"workspace_id", "audit_id", "action_code", "ts", "loaded_at"},
}
_TABLES_WITHOUT_KEY = ("storage_stats", "term_links", "audit_records")


def _corrupt_value(value: object, replacement: object, rng: random.Random) -> object:
    random_draw = rng.random()
    if random_draw < 0.06:
        return None
    if random_draw < 0.14:
        return replacement
    if isinstance(value, str) and not value.startswith("<") and random_draw < 0.35:
        return rng.choice(
            [value.upper(), value.lower(), f"{value}  ", f" {value}", "", "  "]
        )
    if isinstance(value, list):
        return [
            _corrupt_value(item, item, rng)
            for item in value + value[: rng.randrange(2)]
        ]
    if isinstance(value, dict):
        return {name: _corrupt_value(item, item, rng) for name, item in value.items()}
    return value


def write_messy_copy(source_dir: Path, target_dir: Path, seed: int) -> Path:
    """Write corrupted copies of the tables in ``source_dir`` to ``target_dir``."""
    rng = random.Random(seed)
    generated_tables = generate_random_workspaces(rng)
    tables = {}
    for table in SCHEMAS:
        # Duplicate rows must stay identical, so deduplicate now and add duplicates after corruption.
        rows = list({repr(row): row for row in read_rows(source_dir, table)}.values())
        corrupted_rows = [
            {
                column: (
                    value
                    if column in _PROTECTED_COLUMNS[table]
                    else _corrupt_value(value, other_row[column], rng)
                )
                for column, value in row.items()
            }
            for row, other_row in zip(rows, rng.choices(rows, k=len(rows)))
        ]
        corrupted_rows += generated_tables[table]
        if table in _TABLES_WITHOUT_KEY:
            corrupted_rows += rng.choices(corrupted_rows, k=len(rows) // 5)
        rng.shuffle(corrupted_rows)
        tables[table] = corrupted_rows
    return write_tables(target_dir, tables)
