"""DuckDB SQL builders for training and forecasting, used in the reports' reference queries.

These implement the definitions without optimization: every depth is aggregated from the raw rows, survival is a
cumulative product, and every subscriber row is joined to each of its sources for each period.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from cohortcast.config import DAILY, LEVELS, MONTHLY, WEEKLY, Cadence

SEGMENT = "country, network_operator, advertiser"
TEXT_KEYS = f"region, {SEGMENT}, periodicity"
COHORT = f"vintage, {TEXT_KEYS}"
PRODUCT = (
    "region, country, network_operator, pid, advertiser, advertiser_id, periodicity"
)
ATTRIBUTES = f"{PRODUCT}, price_point"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def union_cadences(query_fn: Callable[[Cadence], str]) -> str:
    return union_all(
        f"SELECT '{c.name}' AS cadence, * FROM ({query_fn(c)})"
        for c in (WEEKLY, MONTHLY)
    )


def all_not_null(columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns.split(", "))


def same(left: str, right: str, join_keys: str) -> str:
    """Build a null-safe equality join condition."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}"
        for key in join_keys.split(", ")
    )


def subscribers(cadence: Cadence) -> str:
    """Select a cadence's subscribers with a `vintage` column and a `payments` list."""
    return f"""
    SELECT tracking_id, joined_date, {cadence.vintage_column} AS vintage, {ATTRIBUTES},
           [{", ".join(cadence.payment_columns)}] AS payments
    FROM {cadence.name}ly_subscribers"""


def payments(input_sql: str) -> str:
    """Unnest `payments` into one row per subscriber row and period."""
    return f"""
    SELECT * EXCLUDE (payments), payments[1] AS first_payment,
           generate_subscripts(payments, 1)::INT AS period, unnest(payments) AS payment
    FROM ({input_sql})"""


def period_start(cadence: Cadence, period_expr: str = "period") -> str:
    interval_fn = "to_months" if cadence == MONTHLY else "to_weeks"
    return f"(joined_date + {interval_fn}(({period_expr} - 1)::INT))::DATE"


def known_as_of(cadence: Cadence, as_of: date) -> str:
    return f"""
    SELECT * REPLACE (
        [if({period_start(cadence, "t")} <= DATE '{as_of}', paid, NULL) FOR paid, t IN payments] AS payments)
    FROM ({subscribers(cadence)}) WHERE joined_date <= DATE '{as_of}'"""


def recent_joiners(cadence: Cadence, as_of: date) -> str:
    return f"SELECT * FROM ({subscribers(cadence)}) WHERE joined_date BETWEEN DATE '{as_of}' - 27 AND DATE '{as_of}'"


def shift_late_payments(input_sql: str) -> str:
    return f"""
    SELECT * REPLACE (list_resize([paid FOR paid IN payments IF paid <> 0], len(payments), 0::DOUBLE) AS payments)
    FROM ({input_sql})"""


def cells(
    input_sql: str,
    cadence: Cadence,
    levels: Sequence[str] = LEVELS,
    row_age: str = "NULL::BIGINT",
) -> str:
    """Select the mean payment, chained and direct survival, and eligibility per depth, segment, vintage and period."""
    segment_keys = ", ".join(levels)
    means_sql = union_all(
        f"""
        SELECT {depth} AS depth, {", ".join([*levels[:depth], *(f"NULL AS {key}" for key in levels[depth:])])},
               vintage, period, count(first_payment) AS n, avg(payment) AS raw_mean, min({row_age}) AS supplied_age
        FROM training_payments WHERE {all_not_null(", ".join(levels[:depth]))}
        GROUP BY {", ".join(levels[:depth])}, vintage, period"""
        for depth in range(1, len(levels) + 1)
    )
    age_expr, max_windowed_period, window_span = {
        "day": ("newest - vintage", 183, 4),
        "week": (
            "(newest // 100 - vintage // 100) * 52 + newest % 100 - vintage % 100",
            26,
            4,
        ),
        "month": (
            "(newest // 100 - vintage // 100) * 12 + newest % 100 - vintage % 100",
            6,
            1,
        ),
    }[cadence.name]
    cell_window = (
        f"WINDOW cell AS (PARTITION BY depth, {segment_keys}, vintage ORDER BY period)"
    )
    return f"""
    WITH training_payments AS NOT MATERIALIZED ({payments(input_sql)}),
    cell_means AS (
        SELECT *, max(vintage) OVER level AS newest,
               if(period = 1 AND raw_mean = 0, avg(raw_mean) OVER level, raw_mean) AS mean
        FROM ({means_sql}) WINDOW level AS (PARTITION BY depth, period)),
    cell_steps AS (
        SELECT *, coalesce(supplied_age, {age_expr}) AS age,
               coalesce(first_value(raw_mean) OVER cell = 0, false) AS imputed,
               if(period = 1, 1, mean / nullif(lag(mean) OVER cell, 0)) AS step,
               if(period = 1, 1, mean / nullif(first_value(mean) OVER cell, 0)) AS direct
        FROM cell_means {cell_window})
    SELECT *, if(bool_or(step IS NULL) OVER cell, NULL, product(step) OVER cell) AS chained,
           period >= 2 AND age >= period AND (period > {max_windowed_period} OR age <= period + {window_span}) AS eligible
    FROM cell_steps {cell_window}"""


def model(
    input_sql: str,
    cadence: Cadence,
    estimator: str = "chained",
    levels: Sequence[str] = LEVELS,
    multiplier: str = "pow(10, depth)",
    row_age: str = "NULL::BIGINT",
    recruiting_only: bool = True,
) -> str:
    segment_keys = ", ".join(["depth", *levels])
    return f"""
    WITH taught AS (
        SELECT {segment_keys}, period, avg({estimator}) AS rate, sum(n) * {multiplier} AS weight
        FROM ({cells(input_sql, cadence, levels, row_age)}) WHERE eligible GROUP BY {segment_keys}, period),
    kept AS (
        SELECT DISTINCT {segment_keys} FROM taught
        {"QUALIFY period = min(period) OVER (PARTITION BY depth)" if recruiting_only else ""})
    SELECT grid.*, coalesce(rate, 0) AS rate, coalesce(weight, 0)::DOUBLE AS weight
    FROM (SELECT *, unnest(range(2, {cadence.horizon + 1}))::INT AS period FROM kept) grid
    LEFT JOIN taught ON {same("grid", "taught", f"{segment_keys}, period")}"""


def priors(cadence: Cadence) -> str:
    if cadence == DAILY:
        return "FROM daily_priors"
    return f"""
    SELECT region, unnest(range(2, {cadence.horizon + 1}))::INT AS period,
           unnest([{", ".join(cadence.rate_columns)}]) AS rate, unnest([{", ".join(cadence.weight_columns)}]) AS weight
    FROM {cadence.name}ly_priors"""


def sources(input_sql: str, curves_sql: str, cadence: Cadence) -> str:
    """Join each row to the rate and weight of every matching `source` and period."""
    trained_sql = union_all(
        f"""
        SELECT scored.*, '{level}' AS source, period, rate, weight
        FROM scored JOIN curves USING ({", ".join(LEVELS[:depth])}) WHERE depth = {depth}"""
        for depth, level in enumerate(LEVELS, start=1)
    )
    regional_sql = f"""
    UNION ALL
    SELECT scored.*, 'region' AS source, period, coalesce(rate, 0) AS rate, coalesce(weight, 0) AS weight
    FROM scored JOIN ({priors(cadence)}) USING (region)"""
    return f"WITH scored AS ({input_sql}), curves AS ({curves_sql}) {trained_sql} {regional_sql}"


def forecast(
    input_sql: str, curves_sql: str, cadence: Cadence, key: str = "tracking_id"
) -> str:
    """Select the forecast `amount` and `final_rate` per id and period."""
    return f"""
    WITH firsts AS (
        SELECT {key}, avg(coalesce(payments[1], 0)) AS first, unnest(range(1, {cadence.horizon + 1}))::INT AS period
        FROM ({input_sql}) GROUP BY {key}),
    blended AS (
        SELECT {key}, period, sum(coalesce(first, 0) * rate * weight) / nullif(sum(weight), 0) AS later
        FROM ({sources(f"SELECT {key}, region, {SEGMENT}, payments[1] AS first FROM ({input_sql})", curves_sql, cadence)})
        GROUP BY ALL)
    SELECT {key}, period, if(period = 1, first, coalesce(later, 0)) AS amount,
           if(period = 1, 1, coalesce(later / nullif(first, 0), 0)) AS final_rate
    FROM firsts LEFT JOIN blended USING ({key}, period)"""


def rows_with_forecast(input_sql: str, curves_sql: str, cadence: Cadence) -> str:
    """Join each row's actual `payment` to the forecast on id and period."""
    return f"SELECT * FROM ({payments(input_sql)}) JOIN ({forecast(input_sql, curves_sql, cadence)}) USING (tracking_id, period)"


def with_payout(input_sql: str) -> str:
    tier_keys = (SEGMENT, "country, advertiser", "country")
    join_clauses = "\n".join(
        f"""LEFT JOIN (
            SELECT {join_keys}, {tier} AS tier{tier}, count(*) AS n{tier}, avg(payout) AS payout{tier}
            FROM payout_costs WHERE payout IS NOT NULL GROUP BY {join_keys}) USING ({join_keys})"""
        for tier, join_keys in enumerate(tier_keys, start=1)
    )
    return f"""
    SELECT priced.*, coalesce(tier1, tier2, tier3) AS tier, coalesce(n1, n2, n3, 0) AS observations,
           coalesce(payout1, payout2, payout3, 0) AS payout
    FROM ({input_sql}) priced {join_clauses}"""
