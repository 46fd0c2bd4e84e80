"""Approximate platform-wide metrics from mergeable sketches, using one scan and a small shuffle.

Distinct counts use theta sketches. Their estimate depends only on the set of values, not on row
order or duplicates, and is exact up to 2^``precision`` values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.text import text_key
from casewright.functions.times import month_start
from casewright.operators.terms import with_term_names
from casewright.sources.schemas import ARTIFACT_KEY, WORKSPACE

# Gives a standard error of about 1.1% and uses at most 64 KB per sketch.
SKETCH_PRECISION = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
SIZE_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def _estimate_union_size(sketch_col: str, precision: int) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, precision))


def estimate_distinct_artifacts(
    audit: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate the number of distinct audited artifacts per workspace and month.

    A null workspace or month marks a total across that dimension.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(*ARTIFACT_KEY), precision)
    return (
        audit.filter(F.col("artifact_id").isNotNull())
        .groupBy(WORKSPACE, month_start("ts").alias("usage_month"))
        .agg(F.count("*").alias("rows"), sketch.alias("artifacts"))
        .cube(WORKSPACE, "usage_month")
        .agg(
            F.sum("rows").alias("row_count"),
            _estimate_union_size("artifacts", precision).alias("approx_artifacts"),
        )
    )


def estimate_term_reach(
    links: DataFrame, artifacts: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate how many documents and workspaces each term text matches across the platform.

    Links are pre-aggregated into sketches by term id, so only one row per term is joined to its
    text.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(WORKSPACE, "doc_id"), precision)
    term_sketches = links.groupBy(WORKSPACE, "term_id").agg(
        F.count("*").alias("links"), sketch.alias("docs")
    )
    approx_workspaces = F.theta_sketch_estimate(
        F.theta_sketch_agg(WORKSPACE, precision)
    )
    return (
        with_term_names(term_sketches, artifacts)
        .filter(F.col("term").isNotNull())
        .groupBy(text_key("term").alias("term"))
        .agg(
            F.sum("links").alias("link_count"),
            _estimate_union_size("docs", precision).alias("approx_docs"),
            approx_workspaces.alias("approx_workspaces"),
        )
    )


def profile_file_sizes(
    files: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return the exact count, total size and approximate quantiles per workspace and file type."""
    quantiles = F.percentile_approx(
        "size_bytes", list(SIZE_QUANTILES.values()), accuracy
    )
    return (
        files.filter(F.col("size_bytes").isNotNull())
        .groupBy(WORKSPACE, "file_type")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(SIZE_QUANTILES)
            ],
        )
    )
