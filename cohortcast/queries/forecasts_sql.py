"""DuckDB SQL equivalents of the queries in `cohortcast.queries.forecasts`."""

from cohortcast.config import MONTHLY, WEEKLY, Cadence
from cohortcast.queries import common_sql as sql
from cohortcast.queries.common import DATA_END
from cohortcast.queries.common_sql import COHORT, PRODUCT, SEGMENT, TEXT_KEYS
from cohortcast.queries.extracts_sql import IMPORT_STAGED_EXTRACTS, STAGED_FILE_CHECK


def _model(cadence: Cadence) -> str:
    return sql.model(sql.subscribers(cadence), cadence)


def _forecast_all_subscribers(cadence: Cadence) -> str:
    return sql.rows_with_forecast(sql.subscribers(cadence), _model(cadence), cadence)


def _wide_forecast(cadence: Cadence) -> str:
    amount_exprs = [
        f"max(amount) FILTER (period = {t}) AS {cadence.name}{t:02d}"
        for t in cadence.periods
    ]
    rate_exprs = [
        f"max(final_rate) FILTER (period = {t}) AS rate{t:02d}final"
        for t in cadence.later_periods
    ]
    return f"""
    SELECT tracking_id, {", ".join(amount_exprs + rate_exprs)}
    FROM ({sql.forecast(sql.subscribers(cadence), _model(cadence), cadence)}) GROUP BY tracking_id"""


def _catalog_points(forecast_sql: str) -> str:
    return f"""
    SELECT DISTINCT vintage, {PRODUCT}, tracking_id, period, final_rate FROM ({forecast_sql})
    QUALIFY tracking_id = min(tracking_id) OVER (PARTITION BY vintage, {PRODUCT})"""


def published_curves(forecast_sql: str) -> str:
    return f"""
    WITH live AS (
        SELECT DISTINCT {COHORT}, tracking_id, period, final_rate FROM ({_catalog_points(forecast_sql)})
        QUALIFY max(final_rate) FILTER (period = 2) OVER (PARTITION BY tracking_id) <> 0)
    SELECT {COHORT}, printf('rate%02dfinal', period) AS period_label, final_rate AS rates,
           if({sql.all_not_null(COHORT)}, sum(final_rate) OVER (PARTITION BY {COHORT}, tracking_id ORDER BY period), NULL)
               AS lifetime
    FROM live QUALIFY tracking_id = min(tracking_id) OVER (PARTITION BY {COHORT})"""


def period_totals(forecast_sql: str) -> str:
    return f"""
    SELECT {COHORT}, period, 'final-curves' AS model_version, sum(amount) AS prediction
    FROM ({forecast_sql}) WHERE {sql.all_not_null(COHORT)} GROUP BY {COHORT}, period"""


def segment_value(forecast_sql: str) -> str:
    cohorts_sql = f"""
    SELECT {COHORT}, sum(amount) AS amount, 'final-curves' AS model_version, count(DISTINCT tracking_id) AS volume
    FROM ({forecast_sql}) WHERE {sql.all_not_null(COHORT)} GROUP BY {COHORT}"""
    return (
        f"SELECT * EXCLUDE (tier, observations) FROM ({sql.with_payout(cohorts_sql)})"
    )


def _file_scores(cadence: Cadence) -> str:
    accepted_rows_sql = f"""
    SELECT *, [first_amount] AS payments FROM ({IMPORT_STAGED_EXTRACTS})
    WHERE cadence = '{cadence.name}'
      AND file_name IN (SELECT file_name FROM ({STAGED_FILE_CHECK}) WHERE verdict = 'accepted')"""
    return f"""
    SELECT file_name, tracking_id, '{cadence.name}' AS cadence, max(amount) FILTER (period = 1) AS first_amount,
           max(amount) FILTER (period = 2) AS second_amount, sum(amount) AS forecast_value, sum(final_rate) AS lifetime
    FROM ({sql.forecast(accepted_rows_sql, _model(cadence), cadence, "file_name, tracking_id")}) GROUP BY file_name, tracking_id"""


FORECAST_WEEKLY = _wide_forecast(WEEKLY)
FORECAST_MONTHLY = _wide_forecast(MONTHLY)
SCORE_STAGED_FILES = sql.union_all(map(_file_scores, (WEEKLY, MONTHLY)))
PUBLISHED_CURVES = sql.union_cadences(
    lambda cadence: published_curves(_forecast_all_subscribers(cadence))
)
PERIOD_TOTALS = sql.union_cadences(
    lambda cadence: period_totals(_forecast_all_subscribers(cadence))
)
SEGMENT_VALUE = sql.union_cadences(
    lambda cadence: segment_value(_forecast_all_subscribers(cadence))
)

CURVE_CATALOG = sql.union_cadences(lambda cadence: f"""
    SELECT vintage, {PRODUCT}, tracking_id, max(final_rate) FILTER (period = 2) AS second_rate,
           arg_max(final_rate, period) AS last_rate, sum(final_rate) AS lifetime
    FROM ({_catalog_points(_forecast_all_subscribers(cadence))}) GROUP BY ALL""")

VALUE_RECONCILIATION = sql.union_cadences(lambda cadence: f"""
    WITH id_values AS (
        SELECT tracking_id, sum(amount) AS value
        FROM ({sql.forecast(sql.subscribers(cadence), _model(cadence), cadence)}) GROUP BY tracking_id),
    valued AS (
        SELECT vintage, value, {sql.all_not_null(TEXT_KEYS)} AS keyed,
               row_number() OVER (PARTITION BY tracking_id, {COHORT}) > 1 AS again
        FROM ({sql.subscribers(cadence)}) JOIN id_values USING (tracking_id))
    SELECT vintage, count(*) AS row_count, count(*) FILTER (NOT keyed) AS unkeyed_rows,
           count(*) FILTER (keyed AND again) AS surplus_rows, sum(if(keyed, value, 0)) AS reported_value,
           sum(if(keyed, 0, value)) AS unkeyed_value, sum(if(keyed AND again, value, 0)) AS surplus_value
    FROM valued GROUP BY vintage""")

REVENUE_OUTLOOK = sql.union_cadences(
    lambda cadence: f"""
    SELECT country, strftime({sql.period_start(cadence)}, '%Y%m')::BIGINT AS calendar_month, count(*) AS periods_due,
           sum(amount) AS expected_revenue, sum(amount * payout) AS expected_net
    FROM ({sql.with_payout(_forecast_all_subscribers(cadence))}) WHERE {sql.period_start(cadence)} > DATE '{DATA_END}' GROUP BY ALL"""
)

FORECAST_ATTRIBUTION = f"""
WITH segments AS (
    SELECT region, {SEGMENT}, sum(coalesce(week01, 0)) AS first_total FROM weekly_subscribers GROUP BY ALL),
shares AS (
    SELECT *, coalesce(weight / nullif(sum(weight) OVER (PARTITION BY region, {SEGMENT}, period), 0), 0) AS share
    FROM ({sql.sources("SELECT * FROM segments", _model(WEEKLY), WEEKLY)})),
parts AS (
    SELECT region, {SEGMENT}, source, avg(share) AS mean_share, sum(rate * share) AS part FROM shares GROUP BY ALL)
SELECT grid.* EXCLUDE (first_total), part IS NOT NULL AS matched, coalesce(mean_share, 0) AS weight_share,
       coalesce(part, 0) AS lifetime_part, lifetime_part * first_total AS value_part
FROM (SELECT *, unnest(['region', 'country', 'network_operator', 'advertiser']) AS source FROM segments) grid
LEFT JOIN parts ON {sql.same("grid", "parts", f"region, {SEGMENT}, source")}"""

PAYOUT_FALLBACK = sql.with_payout(f"""
    SELECT {SEGMENT}, count(*) AS subscriber_rows FROM ({sql.union_cadences(sql.subscribers)})
    WHERE {sql.all_not_null(SEGMENT)} GROUP BY ALL""")

_REPORT_LEVELS = {
    "periodicity": f"joined_week, {SEGMENT}, periodicity",
    "advertiser": f"joined_week, {SEGMENT}",
    "network_operator": "joined_week, country, network_operator",
    "country": "joined_week, country",
}
_ROLLUP_CTES = ",".join(
    f"""
    by_{level} AS (
        SELECT {keys}, sum(amount) AS amount, sum(volume)::BIGINT AS volume, avg(payout) AS payout
        FROM by_{child_level} GROUP BY {keys})"""
    for (level, keys), child_level in zip(
        _REPORT_LEVELS.items(), ["cohort", *_REPORT_LEVELS]
    )
)
_LEVELS_WITH_SIGNUPS = " UNION ALL BY NAME ".join(f"""
    SELECT '{level}' AS report_level, * FROM by_{level}
    LEFT JOIN (SELECT {keys}, sum(coalesce(joins, 0))::BIGINT AS joins FROM signup_counts GROUP BY ALL)
    USING ({keys})""" for level, keys in _REPORT_LEVELS.items())

ACQUISITION_REPORT = f"""
WITH by_cohort AS (SELECT *, vintage AS joined_week FROM ({segment_value(_forecast_all_subscribers(WEEKLY))})), {_ROLLUP_CTES}
SELECT *, amount / volume AS bltv, amount * payout / volume AS maxcpa,
       if(joins IS NULL, 0, amount / nullif(joins, 0)) AS jltv,
       if(joins IS NULL, 0, amount * payout / nullif(joins, 0)) AS maxcpo
FROM ({_LEVELS_WITH_SIGNUPS})"""

TOP_ADVERTISERS = f"""
SELECT joined_week, country, (row_number() OVER ranking)::INT AS place, network_operator, advertiser, volume, maxcpa,
       lag(joined_week) OVER weeks AS previous_week, lag(maxcpa) OVER weeks AS previous_maxcpa
FROM ({ACQUISITION_REPORT}) WHERE report_level = 'advertiser'
WINDOW weeks AS (PARTITION BY {SEGMENT} ORDER BY joined_week),
       ranking AS (PARTITION BY joined_week, country
                   ORDER BY round(maxcpa, 9) DESC, volume DESC, network_operator, advertiser)
QUALIFY place <= 3"""

PAYBACK_PERIODS = f"""
WITH weekly_forecasts AS ({_forecast_all_subscribers(WEEKLY)}),
earned AS (
    SELECT {COHORT}, period, sum(prediction) OVER (PARTITION BY {COHORT} ORDER BY period) * payout / volume AS earnings
    FROM ({period_totals("FROM weekly_forecasts")}) JOIN ({segment_value("FROM weekly_forecasts")}) USING ({COHORT}))
SELECT vintage AS joined_week, {TEXT_KEYS}, price, arg_max(earnings, period) AS first_year_earnings,
       min(period) FILTER (earnings >= price - 1e-6) AS payback_period
FROM (SELECT *, unnest([2, 5, 10]) AS price FROM earned) GROUP BY ALL"""

SIGNUP_CONVERSION = f"""
WITH billed AS (SELECT joined_week, {SEGMENT}, count(DISTINCT tracking_id) AS ids FROM weekly_subscribers GROUP BY ALL),
reported AS (SELECT joined_week, {SEGMENT}, sum(coalesce(joins, 0))::BIGINT AS joins FROM signup_counts GROUP BY ALL)
SELECT joined_week, {SEGMENT}, coalesce(ids, 0) AS volume, joins, volume / nullif(joins, 0) AS conversion,
       CASE WHEN joins IS NULL THEN 'no_signups' WHEN volume = 0 THEN 'no_subscribers'
            WHEN volume > joins THEN 'more_billed_than_joined' ELSE 'ok' END AS status
FROM billed FULL JOIN reported USING (joined_week, {SEGMENT}) WHERE {sql.all_not_null(SEGMENT)}"""

RESTATE_COHORT_VALUE = sql.union_cadences(lambda cadence: f"""
    WITH carried AS MATERIALIZED ({_forecast_all_subscribers(cadence)}),
    parts AS (
        SELECT {COHORT}, coalesce(sum(payment), 0) AS collected,
               coalesce(sum(amount) FILTER (payment IS NOT NULL), 0) AS forecast_to_date,
               coalesce(sum(amount) FILTER (payment IS NULL), 0) AS remaining
        FROM carried GROUP BY {COHORT})
    SELECT {COHORT}, volume, collected, forecast_to_date, remaining, collected + remaining AS restated_amount,
           amount * payout / volume AS maxcpa, restated_amount * payout / volume AS restated_maxcpa
    FROM parts JOIN ({segment_value("FROM carried")}) USING ({COHORT})""")
