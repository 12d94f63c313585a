"""DuckDB SQL equivalents of the queries in `cohortcast.queries.runs`. Each fold and variant is trained separately."""

from collections.abc import Callable
from datetime import date

from cohortcast.config import WEEKLY, Cadence
from cohortcast.queries import common_sql as sql
from cohortcast.queries.common import AS_OF, BACKTEST_DAYS
from cohortcast.queries.common_sql import COHORT, SEGMENT
from cohortcast.queries.forecasts_sql import (
    period_totals,
    published_curves,
    segment_value,
)
from cohortcast.queries.publishing_sql import (
    ARCHIVE_CURVE_HISTORY,
    PUBLISH_CURVE_TABLES,
)


def _forecast_as_of(cadence: Cadence, day: date) -> str:
    return sql.rows_with_forecast(
        sql.recent_joiners(cadence, day),
        sql.model(sql.known_as_of(cadence, day), cadence),
        cadence,
    )


def _union_folds(build_query: Callable[[date], str]) -> str:
    return sql.union_all(
        f"SELECT DATE '{day}' AS as_of, * FROM ({build_query(day)})"
        for day in BACKTEST_DAYS
    )


def _buckets(day: date, model_sql: str) -> str:
    return f"""
    SELECT sum(amount) AS forecast, sum(payment) AS paid
    FROM ({sql.rows_with_forecast(sql.recent_joiners(WEEKLY, day), model_sql, WEEKLY)})
    WHERE period >= 2 AND payment IS NOT NULL GROUP BY {SEGMENT}, period"""


def _estimator_buckets(day: date) -> str:
    snapshot_sql = sql.known_as_of(WEEKLY, day)
    models = {
        "chained": sql.model(snapshot_sql, WEEKLY),
        "direct": sql.model(snapshot_sql, WEEKLY, estimator="direct"),
        "late_bill": sql.model(sql.shift_late_payments(snapshot_sql), WEEKLY),
    }
    return sql.union_all(
        f"SELECT '{name}' AS estimator, * FROM ({_buckets(day, models[name])})"
        for name in models
    )


def _base_buckets(day: date) -> str:
    buckets_sql = sql.union_all(
        f"""
        SELECT {base} AS base, *
        FROM ({_buckets(day, f"SELECT * REPLACE (weight * pow({base}, depth) AS weight) FROM unweighted")})"""
        for base in (1, 2, 5, 10, 20, 100)
    )
    return f"WITH unweighted AS ({sql.model(sql.known_as_of(WEEKLY, day), WEEKLY, multiplier='1')}) FROM ({buckets_sql})"


_WEIGHTED_ERROR = "sum(abs(forecast - paid)) / nullif(sum(abs(paid)), 0)"

WEEKLY_REFRESH = sql.union_cadences(lambda cadence: f"""
    SELECT {COHORT}, yearweek(DATE '{AS_OF}') AS run_week, amount, model_version, volume, payout
    FROM ({segment_value(_forecast_as_of(cadence, AS_OF))})""")

REFRESHED_CURVES = sql.union_cadences(
    lambda cadence: published_curves(_forecast_as_of(cadence, AS_OF))
)

REFRESH_RESTART = f"""
WITH new_curves AS ({REFRESHED_CURVES})
SELECT 'current' AS store, * FROM new_curves
UNION ALL
SELECT 'history', * FROM (FROM new_curves UNION ({ARCHIVE_CURVE_HISTORY}) UNION ({PUBLISH_CURVE_TABLES}))"""

ROLLING_BACKTEST = _union_folds(
    lambda day: sql.union_cadences(
        lambda cadence: period_totals(_forecast_as_of(cadence, day))
    )
)

_FOLD_SIZES = sql.union_cadences(lambda cadence: f"""
    SELECT as_of, yearweek(as_of - 21) AS first_week, yearweek(as_of) AS last_week,
           count(joined_date) AS training_rows, max(vintage) AS newest_vintage,
           coalesce(sum(list_count([if({sql.period_start(cadence, "t")} <= as_of, paid, NULL)
                                    FOR paid, t IN payments])), 0)::BIGINT AS known_payments,
           count(*) FILTER (joined_date > as_of - 28) AS scoring_rows,
           count(DISTINCT tracking_id) FILTER (joined_date > as_of - 28) AS scoring_ids
    FROM (SELECT DATE '{AS_OF}' - 28 * range::INT AS as_of FROM range(13))
    LEFT JOIN ({sql.subscribers(cadence)}) ON joined_date <= as_of GROUP BY as_of""")
BACKTEST_FOLDS = f"SELECT as_of, * EXCLUDE (as_of) FROM ({_FOLD_SIZES})"

BACKTEST_ACCURACY = f"""
SELECT as_of, cadence, country, period, count(*) AS compared, sum(amount) AS predicted, sum(payment) AS actual,
       predicted / nullif(actual, 0) AS forecast_ratio, avg(abs(amount - payment)) AS mean_abs_error
FROM ({_union_folds(lambda day: sql.union_cadences(lambda cadence: _forecast_as_of(cadence, day)))})
WHERE period >= 2 AND payment IS NOT NULL GROUP BY as_of, cadence, country, period"""

ESTIMATOR_COMPARISON = f"""
SELECT as_of, estimator, count(*) AS buckets, sum(forecast) AS predicted, sum(paid) AS actual,
       {_WEIGHTED_ERROR} AS weighted_error
FROM ({_union_folds(_estimator_buckets)}) GROUP BY as_of, estimator"""

LEVEL_WEIGHT_SEARCH = f"""
SELECT base, {_WEIGHTED_ERROR} AS weighted_error,
       (row_number() OVER (ORDER BY round(weighted_error, 9), base))::INT AS place
FROM (SELECT unnest([1, 2, 5, 10, 20, 100]) AS base) LEFT JOIN ({_union_folds(_base_buckets)}) USING (base)
GROUP BY base"""
