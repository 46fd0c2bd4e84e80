"""Delimited lists, sorted by lower-cased and then exact text. An empty list is null.

A list is a single value, so it must be built in one task. To limit that task's load, duplicates in
a large label are counted rather than collected, and callers build lists only where they are shown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, all_of, as_column
from casewright.functions.text import text_key
from casewright.primitives.skew import SALT, in_large_group

_VARIANT_SALTS = 256


def _build_entry(item: Column, repeats: Column) -> Column:
    entry = F.struct(
        F.lower(item).alias("order"), item.alias("item"), repeats.alias("repeats")
    )
    return F.when(item.isNotNull(), entry)


def _join_or_null(items: Column, separator: str) -> Column:
    return F.when(F.size(items) > 0, F.array_join(items, separator))


def join_sorted(items: Column, separator: str) -> Column:
    """Sort an array's non-null items and join them into a delimited list."""
    entries = F.transform(
        F.array_compact(items), lambda item: _build_entry(item, F.lit(1))
    )
    return _join_or_null(F.sort_array(entries)["item"], separator)


def collect_sorted_list(
    item: ColumnOrName, separator: str, repeats: ColumnOrName | None = None
) -> Column:
    """Aggregate a group's non-null items into a sorted, delimited list, each ``repeats`` times."""
    repeat_count = F.lit(1) if repeats is None else as_column(repeats).cast("int")
    entries = F.sort_array(F.collect_list(_build_entry(as_column(item), repeat_count)))
    if repeats is None:
        return _join_or_null(entries["item"], separator)

    def repeat_item(entry: Column) -> Column:
        suffix = F.repeat(
            F.concat(F.lit(separator), entry["item"]), entry["repeats"] - 1
        )
        return F.concat(entry["item"], suffix)

    return _join_or_null(F.transform(entries, repeat_item), separator)


def _collect_small_labels(
    df: DataFrame,
    scope: Sequence[str],
    label: str,
    variant: str,
    item: str,
    output_col: str,
) -> DataFrame:
    """Compute :func:`collect_list_per_label` in one shuffle that sends each label to one task."""
    group = [*scope, "_label"]
    keys_not_null = all_of(F.col(key).isNotNull() for key in group)
    item_list = collect_sorted_list(F.when(keys_not_null, F.col(item)), "; ")
    # Each task holds two sorts at once, so double the partition count to halve its rows.
    num_partitions = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, *scope, text_key(label))
        .withColumn("_label", text_key(label))
        .groupBy(*group)
        .agg(
            item_list.alias(output_col),
            F.collect_set(F.struct(label, variant)).alias("_spellings"),
        )
        .select(*group, output_col, F.inline("_spellings"))
        .groupBy(*group, text_key(variant), output_col)
        .agg(F.min(label).alias(label), F.min(variant).alias(variant))
        .select(*scope, label, variant, output_col)
    )


def _collect_large_labels(
    df: DataFrame,
    scope: Sequence[str],
    label: str,
    variant: str,
    item: str,
    output_col: str,
) -> DataFrame:
    """Compute :func:`collect_list_per_label` for labels with too many variants for one task.

    Variants are salted and aggregated separately, and the list is replicated to the salts in use.
    """
    group = [*scope, "_label"]
    keyed = df.withColumns({"_label": text_key(label), "_variant": text_key(variant)})
    salted = keyed.withColumn(
        SALT, F.pmod(F.xxhash64("_variant"), F.lit(_VARIANT_SALTS))
    )
    spellings = salted.groupBy(*group, SALT, "_variant").agg(
        F.min(label).alias(label), F.min(variant).alias(variant)
    )
    item_lists = (
        salted.dropna(subset=[label])
        .groupBy(*group, SALT, item)
        .count()
        .groupBy(*group)
        .agg(
            collect_sorted_list(item, "; ", repeats="count").alias(output_col),
            F.collect_set(SALT).alias(SALT),
        )
        .withColumn(SALT, F.explode(SALT))
    )
    return spellings.join(item_lists, [*group, SALT], "left").select(
        *scope, label, variant, output_col
    )


def collect_list_per_label(
    df: DataFrame,
    scope: Sequence[str],
    label: str,
    variant: str,
    item: str,
    output_col: str,
) -> DataFrame:
    """Return one row per scope, ``label`` and ``variant``, listing the items of the whole label.

    Labels and variants are grouped using the platform's text comparison, and the minimum spelling
    of each is returned. A null label gets a null list. Salting takes five shuffles instead of one,
    so rows are counted per label first and only the large labels are salted.
    """
    is_large = in_large_group(df, [*scope, text_key(label)])
    small_labels = _collect_small_labels(
        df.filter(~is_large), scope, label, variant, item, output_col
    )
    large_labels = _collect_large_labels(
        df.filter(is_large), scope, label, variant, item, output_col
    )
    return small_labels.unionByName(large_labels)
