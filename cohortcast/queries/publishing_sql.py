"""DuckDB SQL equivalents of the queries in `cohortcast.queries.publishing`."""

from cohortcast.queries import common_sql as sql
from cohortcast.queries.common_sql import COHORT, TEXT_KEYS

_CURVE = f"cadence, {COHORT}"
_POINT = f"{_CURVE}, period_label"
_LATEST_POINTS_CTE = f"""
winners AS (
    SELECT *, period_label[5:6]::INT AS period FROM curve_loads
    QUALIFY line_id = max(line_id) OVER (PARTITION BY loaded_on, {_POINT}))"""
_LOAD_CALENDAR_CTE = """
calendar AS (
    SELECT cadence, loaded_on, lag(loaded_on) OVER days AS previous_on, lead(loaded_on) OVER days AS next_on
    FROM curve_loads GROUP BY cadence, loaded_on WINDOW days AS (PARTITION BY cadence ORDER BY loaded_on))"""

PUBLISH_CURVE_TABLES = f"""
WITH {_LATEST_POINTS_CTE}
SELECT {_POINT}, rates, lifetime FROM winners QUALIFY loaded_on = max(loaded_on) OVER (PARTITION BY cadence)"""

ARCHIVE_CURVE_HISTORY = (
    f"WITH {_LATEST_POINTS_CTE} SELECT DISTINCT {_POINT}, rates, lifetime FROM winners"
)

CURVE_UPSERT = f"""
SELECT {_POINT}, rates, lifetime, loaded_on FROM curve_loads
QUALIFY row_number() OVER (PARTITION BY {_POINT} ORDER BY loaded_on DESC, line_id DESC) = 1"""

LOAD_COST_TABLE = (
    "SELECT DISTINCT network_operator, advertiser, country, payout FROM payout_costs"
)

CURVE_LOAD_CHECK = f"""
WITH {_LATEST_POINTS_CTE},
balances AS (SELECT *, sum(rates) OVER (PARTITION BY loaded_on, {_CURVE} ORDER BY period) AS running FROM winners),
faults AS (
    SELECT cadence, loaded_on, count(*) AS points, '' IN ({TEXT_KEYS}) AS blank,
           NOT list_has_all(list(period), range(1, if(cadence = 'week', 53, 13))) AS short,
           bool_or(abs(lifetime - running) > 1e-6) AS unbalanced
    FROM balances GROUP BY loaded_on, {_CURVE})
SELECT cadence, loaded_on, line_count, (line_count - sum(points))::BIGINT AS superseded_lines, count(*) AS curves,
       count(*) FILTER (blank) AS blank_curves, count(*) FILTER (short) AS short_curves,
       count(*) FILTER (unbalanced) AS unbalanced_curves, NOT bool_or(blank OR short OR unbalanced) AS clean
FROM faults JOIN (SELECT cadence, loaded_on, count(*) AS line_count FROM curve_loads GROUP BY ALL)
USING (cadence, loaded_on) GROUP BY cadence, loaded_on, line_count"""

CURVE_REVISIONS = f"""
WITH {_LATEST_POINTS_CTE}, {_LOAD_CALENDAR_CTE},
later AS (
    SELECT loaded_on, previous_on, {_POINT}, rates AS new_rate
    FROM winners JOIN calendar USING (cadence, loaded_on) WHERE previous_on IS NOT NULL),
earlier AS (
    SELECT next_on AS loaded_on, calendar.loaded_on AS previous_on, {_POINT}, rates AS old_rate
    FROM winners JOIN calendar USING (cadence, loaded_on) WHERE next_on IS NOT NULL)
SELECT loaded_on, {_CURVE}, previous_on,
       CASE WHEN count(old_rate) = 0 THEN 'added' WHEN count(new_rate) = 0 THEN 'removed'
            WHEN bool_and(old_rate IS NOT DISTINCT FROM new_rate) THEN 'same' ELSE 'changed' END AS change_kind,
       sum(old_rate) AS old_lifetime, sum(new_rate) AS new_lifetime, max(abs(new_rate - old_rate)) AS largest_shift
FROM later FULL JOIN earlier USING (loaded_on, previous_on, {_POINT}) GROUP BY ALL"""

CURVE_VALIDITY_INTERVALS = f"""
WITH {_LATEST_POINTS_CTE}, {_LOAD_CALENDAR_CTE},
steps AS (
    SELECT *, lag((loaded_on, rates, lifetime)) OVER (PARTITION BY {_POINT} ORDER BY loaded_on)
              IS DISTINCT FROM (previous_on, rates, lifetime) AS starts
    FROM winners JOIN calendar USING (cadence, loaded_on)),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {_POINT} ORDER BY loaded_on) AS run FROM steps)
SELECT {_POINT}, min(loaded_on) AS valid_from, last(next_on ORDER BY loaded_on) AS valid_to, count(*) AS loads,
       rates, lifetime
FROM runs GROUP BY {_POINT}, run, rates, lifetime"""

LATEST_CARRIER_CURVE = f"""
WITH {_LATEST_POINTS_CTE}
SELECT cadence, country, network_operator, period, vintage, region, advertiser, periodicity, loaded_on, rates
FROM winners
QUALIFY rank() OVER (PARTITION BY cadence, country, network_operator
                     ORDER BY vintage DESC, region, advertiser, periodicity, loaded_on DESC) = 1"""

PUBLISHED_CURVE_ACCURACY = f"""
WITH {_LATEST_POINTS_CTE},
published AS (FROM winners WHERE period >= 2 QUALIFY loaded_on = min(loaded_on) OVER (PARTITION BY {_POINT}))
SELECT {_CURVE}, period, loaded_on AS published_on, rates AS published_rate, count(*) AS observed,
       sum(payment) / nullif(sum(first_payment), 0) AS actual_rate, abs(actual_rate - rates) AS abs_error
FROM published JOIN ({sql.payments(sql.union_cadences(sql.subscribers))}) USING ({_CURVE}, period)
WHERE payment + first_payment IS NOT NULL GROUP BY {_CURVE}, period, loaded_on, rates"""

VALUE_AT_JOIN_DAY = f"""
WITH {_LATEST_POINTS_CTE},
lifetimes AS (SELECT loaded_on, {_CURVE}, sum(rates) AS lifetime FROM winners GROUP BY ALL),
members AS (SELECT *, row_number() OVER () AS row_no FROM ({sql.union_cadences(sql.subscribers)}))
SELECT members.cadence, tracking_id, joined_date, coalesce(payments[1], 0) AS first_amount, loaded_on,
       lifetimes.vintage AS curve_vintage, lifetime, first_amount * lifetime AS expected_value
FROM members LEFT JOIN lifetimes
ON {sql.same("members", "lifetimes", f"cadence, {TEXT_KEYS}")} AND loaded_on <= joined_date
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY loaded_on DESC, lifetimes.vintage DESC) = 1"""
