"""Test that each query with a reference SQL statement matches the DuckDB result."""

import pytest

from casewright.reports import REPORTS
from casewright.statements import has_statement, load_statement
from tests.helpers import assert_matches_sql, write_tables
from tests.messy_tables import write_messy_copy

REPORTS_WITH_SQL = [name for name in REPORTS if has_statement(name)]


@pytest.fixture(scope="module")
def messy_data(spark, sample_data, tmp_path_factory):
    return write_messy_copy(
        sample_data / "sf0.001", tmp_path_factory.mktemp("messy"), seed=1
    )


@pytest.fixture(scope="module")
def no_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_data, name):
    data_dir = sample_data / "sf0.01"
    result_df = REPORTS[name](spark, data_dir)
    assert assert_matches_sql(result_df, data_dir, load_statement(name)) > 0


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_messy_tables_with_shuffle_joins(
    spark, messy_data, like_a_cluster, name
):
    assert_matches_sql(
        REPORTS[name](spark, messy_data), messy_data, load_statement(name)
    )


@pytest.mark.parametrize("name", REPORTS)
def test_returns_no_data_rows_on_empty_tables(spark, no_data, name):
    header_lines = 1 if name == "workspace_load_file" else 0
    assert len(REPORTS[name](spark, no_data).collect()) == header_lines
