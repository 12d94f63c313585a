from datetime import date
from unittest.mock import patch

from cohortcast import schemas
from cohortcast.config import MONTHLY, WEEKLY
from cohortcast.plans.serving import CostTable, CurveTables, LatestCurves
from tests.support import make_df, collect_sorted, stopping_before


def points(spark, rates, schema=schemas.CURVE_POINTS, **overrides):
    """Build a DataFrame with one curve point per vintage. String segment keys default to null."""
    common_fields = {"period_label": "rate02final", **overrides}
    return make_df(
        spark,
        schema,
        [
            {"vintage": vintage, "rates": rate, **common_fields}
            for vintage, rate in rates.items()
        ],
    )


def test_publish_overwrites_current_table_and_deduplicates_history(spark, folder):
    tables = CurveTables(spark, folder, WEEKLY)
    tables.publish(points(spark, {1: 0.5, 2: 0.4}))
    for _ in range(2):
        tables.publish(points(spark, {1: 0.6}))
    assert collect_sorted(tables.current.read(), "vintage", "rates") == [(1, 0.6)]
    assert collect_sorted(tables.history.read(), "vintage", "rates") == [
        (1, 0.5),
        (1, 0.6),
        (2, 0.4),
    ]
    assert CurveTables(spark, folder, MONTHLY).current.read().isEmpty()


def test_archiving_reads_only_history_partitions_of_published_vintages(spark, folder):
    tables = CurveTables(spark, folder, WEEKLY)
    tables.publish(points(spark, {1: 0.5, 2: 0.4}))
    with (
        patch.object(
            tables.history, "partitions_of", wraps=tables.history.partitions_of
        ) as partitions_spy,
        patch.object(
            tables.history, "append", wraps=tables.history.append
        ) as append_spy,
    ):
        tables.publish(points(spark, {1: 0.6, 3: 0.3}))
    input_files = append_spy.call_args.args[0].inputFiles()
    assert input_files and all(
        "/history/version=1/vintage=1/" in path for path in input_files
    )
    partitions_spy.assert_not_called()


def test_archiving_is_idempotent_for_duplicates_null_rates_and_empty_loads(
    spark, folder
):
    tables = CurveTables(spark, folder, WEEKLY)
    unique_df = points(spark, {1: None, 2: 0.4}, advertiser="")
    for load_df in (
        points(spark, {}),
        unique_df.union(unique_df),
        points(spark, {}),
        unique_df.union(unique_df),
    ):
        tables.publish(load_df)
        assert collect_sorted(tables.current.read()) == collect_sorted(load_df)
    assert collect_sorted(tables.history.read()) == collect_sorted(unique_df)


def test_failed_publish_preserves_previous_table(spark, folder):
    tables = CurveTables(spark, folder, WEEKLY)
    tables.publish(points(spark, {1: 0.5}))
    with stopping_before("current"):
        tables.publish(points(spark, {1: 0.9}))
    assert (
        collect_sorted(tables.current.read(), "rates")
        == collect_sorted(tables.history.read(), "rates")
        == [(0.5,)]
    )


def test_publish_backfills_unarchived_rows_before_overwriting(spark, folder):
    tables = CurveTables(spark, folder, WEEKLY)
    with stopping_before("history"):
        tables.publish(points(spark, {1: 0.5}))
    tables.publish(points(spark, {2: 0.4}))
    assert collect_sorted(tables.history.read(), "rates") == [(0.4,), (0.5,)]


def test_merge_keeps_latest_record_when_loads_arrive_out_of_order(spark, folder):
    def make_load(day, rates):
        return points(
            spark,
            rates,
            schemas.CURVE_LOADS,
            cadence="week",
            loaded_on=date(2021, 1, day),
            line_id=1,
        )

    table = LatestCurves(spark, folder)
    table.merge(make_load(1, {1: 0.5, 2: 0.4}))
    with stopping_before("latest_curves"):
        table.merge(make_load(3, {1: 0.5}))
    table.merge(make_load(3, {1: 0.5}))
    table.merge(make_load(2, {1: 0.6}))
    assert collect_sorted(table.read(), "vintage", "rates", "loaded_on") == [
        (1, 0.5, date(2021, 1, 3)),
        (2, 0.4, date(2021, 1, 1)),
    ]


def test_cost_load_is_idempotent(spark, folder):
    table = CostTable(spark, folder)
    rows = [{"country": "AA"}, {"country": "AA"}, {"country": "aa", "payout": 0.5}]
    for _ in range(2):
        table.load(make_df(spark, schemas.COSTS, rows))
    assert collect_sorted(table.read(), "country", "payout") == [
        ("AA", None),
        ("aa", 0.5),
    ]
