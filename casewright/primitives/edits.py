"""Cell-level edits to a table that is too large, or updated too often, to be copied.

An edits DataFrame has the table's key columns and, for each edited column, a struct of the old
(``was``) and new (``now``) values. The struct is null if the cell is unchanged. An edit applies
only while the table still contains the old value, so later writes to the table take precedence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casewright.functions.columns import ColumnOrName, as_column


def _diff_cell(old_value: Column, new_value: Column) -> Column:
    return F.when(
        ~old_value.eqNullSafe(new_value),
        F.struct(old_value.alias("was"), new_value.alias("now")),
    )


def _split_key_and_edit_columns(edits: DataFrame) -> tuple[list[str], list[str]]:
    edit_cols = [
        field.name for field in edits.schema if isinstance(field.dataType, StructType)
    ]
    return [name for name in edits.columns if name not in edit_cols], edit_cols


def build_cell_edits(
    df: DataFrame,
    keys: Sequence[str],
    changes: Mapping[str, tuple[ColumnOrName, ColumnOrName]],
) -> DataFrame:
    """Build edits from each column's (old, new) value pair, wherever the two values differ."""
    cell_diffs = [
        _diff_cell(*map(as_column, values)).alias(name)
        for name, values in changes.items()
    ]
    return df.select(*keys, *cell_diffs).dropna(how="all", subset=list(changes))


def apply_edits(df: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the full table with edits applied, skipping those whose old value no longer matches."""
    keys, edit_cols = _split_key_and_edit_columns(edits)

    def apply_cell_edit(name: str) -> Column:
        cell_edit = F.col("_edits")[name]
        is_applicable = cell_edit.isNotNull() & cell_edit["was"].eqNullSafe(F.col(name))
        return F.when(is_applicable, cell_edit["now"]).otherwise(F.col(name))

    joined = df.join(
        edits.select(*keys, F.struct(*edit_cols).alias("_edits")), keys, "left"
    )
    return joined.withColumns(
        {name: apply_cell_edit(name) for name in edit_cols}
    ).select(df.columns)


def combine_edits(
    df: DataFrame, earlier_edits: DataFrame, later_edits: DataFrame
) -> DataFrame:
    """Merge two successive sets of edits into one, dropping reverted and stale edits."""
    keys, edit_cols = _split_key_and_edit_columns(earlier_edits)
    edit_cols = list(
        dict.fromkeys(edit_cols + _split_key_and_edit_columns(later_edits)[1])
    )
    affected = df.join(
        earlier_edits.select(keys).union(later_edits.select(keys)), keys, "left_semi"
    )
    original = affected.select(*keys, *edit_cols, F.struct(*edit_cols).alias("_was"))
    edited = apply_edits(apply_edits(original, earlier_edits), later_edits)
    return build_cell_edits(
        edited, keys, {name: (F.col("_was")[name], name) for name in edit_cols}
    )
