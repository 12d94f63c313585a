"""Compare each exact report with its DuckDB reference query on realistic and edge-case tables."""

from importlib import import_module

import pytest

from cohortcast.cli import get_report_registry
from cohortcast.runtime import run_concurrently
from tests.support import assert_same_rows, connect_duckdb

REPORTS = get_report_registry()
SQL_STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            import_module(f"{report.__module__}_sql"), name.upper(), None
        )
    )
}


def assert_report_matches_sql(spark, name, tables_dir):
    expected = connect_duckdb(tables_dir).sql(SQL_STATEMENTS[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(REPORTS[name](spark, tables_dir), expected)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_reference_sql(spark, name, sample_tables, odd_tables):
    run_concurrently(
        spark,
        lambda: assert_report_matches_sql(spark, name, sample_tables),
        lambda: assert_report_matches_sql(spark, name, odd_tables),
    )


@pytest.mark.parametrize(
    "name",
    [
        "segment_value",
        "forecast_monthly",
        "score_staged_files",
        "value_at_join_day",
        "repeated_id_quarantine",
    ],
)
def test_report_matches_reference_sql_when_lookups_exceed_broadcast_limit(
    spark, name, odd_tables, large_lookups
):
    assert_report_matches_sql(spark, name, odd_tables)
