"""Compare sketch estimates with exact results, including inputs large enough to be approximated."""

import math

from pyspark.sql import functions as F

from casewright.operators import estimates
from casewright.plans.audit.queries import approx_documents_touched
from casewright.plans.documents.queries import approx_file_size_quantiles
from casewright.plans.terms.queries import approx_term_reach
from tests.helpers import (
    assert_matches_sql,
    assert_dataframes_equal,
    collect_rows,
    run_duckdb_query,
)


def test_low_cardinality_estimates_are_exact(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    documents_touched_sql = """
        SELECT workspace_id, date_trunc('month', ts)::DATE AS usage_month, count(*) AS row_count,
            count(DISTINCT (workspace_id, artifact_id)) AS approx_artifacts
        FROM audit_records WHERE artifact_id IS NOT NULL GROUP BY CUBE (workspace_id, usage_month)
    """
    assert_matches_sql(
        approx_documents_touched(spark, data_dir), data_dir, documents_touched_sql
    )
    term_reach_sql = """
        SELECT lower(rtrim(artifact_name)) AS term, count(*) AS link_count,
            count(DISTINCT (workspace_id, doc_id)) AS approx_docs,
            count(DISTINCT workspace_id) AS approx_workspaces
        FROM term_links JOIN case_artifacts USING (workspace_id)
        WHERE artifact_id = term_id AND term IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(approx_term_reach(spark, data_dir), data_dir, term_reach_sql)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    audit_df = spark.range(600_000).selectExpr(
        "id % 3 AS workspace_id",
        "id % 300000 DIV 3 AS artifact_id",
        "make_timestamp_ntz(2024, 1 + id DIV 300000, 1, 0, 0, 0) AS ts",
    )
    estimates_df = estimates.estimate_distinct_artifacts(audit_df)
    assert estimates_df.count() == 12
    for workspace_id, estimate in collect_rows(
        estimates_df, "workspace_id approx_artifacts"
    ):
        assert math.isclose(
            estimate, 300_000 if workspace_id is None else 100_000, rel_tol=0.05
        )
    with_duplicates_df = estimates.estimate_distinct_artifacts(
        audit_df.union(audit_df).repartition(5)
    )
    assert_dataframes_equal(
        with_duplicates_df.drop("row_count"), estimates_df.drop("row_count")
    )


def test_quantiles_are_observed_sizes_within_rank_tolerance(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    sorted_sizes_sql = """
        SELECT (workspace_id, file_type), list(size_bytes ORDER BY size_bytes)
        FROM case_files WHERE size_bytes IS NOT NULL GROUP BY ALL
    """
    sizes_by_group = dict(run_duckdb_query(data_dir, sorted_sizes_sql)[1])
    quantiles_df = approx_file_size_quantiles(spark, data_dir)
    assert (
        quantiles_df.filter(F.col("file_count") > estimates.QUANTILE_ACCURACY).count()
        > 0
    )
    for row in quantiles_df.collect():
        sizes = sizes_by_group.pop((row.workspace_id, row.file_type))
        assert (row.file_count, row.total_bytes) == (len(sizes), sum(sizes))
        for column_name, quantile in estimates.SIZE_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * len(sizes)), 1)
            assert (
                row[column_name]
                in sizes[min_rank - 1 : math.ceil((quantile + 0.01) * len(sizes))]
            )
    assert not sizes_by_group
