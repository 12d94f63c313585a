"""DuckDB SQL equivalents of the queries in `cohortcast.queries.extracts`."""

from cohortcast.config import MONTHLY, WEEKLY
from cohortcast.queries import common_sql as sql
from cohortcast.queries.common import AS_OF
from cohortcast.queries.common_sql import ATTRIBUTES, SEGMENT, TEXT_KEYS

EXTRACT_TRAINING_SETS = sql.union_cadences(lambda cadence: f"""
    SELECT * EXCLUDE (payments), payments[1] AS first_amount, list_count(payments)::INT AS known_periods,
           coalesce(list_sum(payments), 0) AS total_amount
    FROM ({sql.known_as_of(cadence, AS_OF)})""")

EXTRACT_SCORING_SETS = sql.union_cadences(lambda cadence: f"""
    SELECT DATE '{AS_OF}' AS as_of, yearweek(as_of - 27) AS first_week, yearweek(as_of) AS last_week,
           tracking_id, vintage, {ATTRIBUTES}, payments[1] AS first_amount
    FROM ({sql.recent_joiners(cadence, AS_OF)})""")

_FILE_CTES = """
split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^;"]*);)*') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)] END AS fields
    FROM extract_lines),
headers AS (
    SELECT file_name, line_text AS header, [lower(field) FOR field IN fields] AS names,
           if(list_contains(names, 'joined_week'), 'week', 'month') AS cadence
    FROM split WHERE is_header),
files AS (
    SELECT *, [name FOR name IN names IF regexp_full_match(name, cadence || '[0-9][0-9]')] AS payment_names,
           coalesce(list_has_all(names, ['tracking_id', 'joined_' || cadence, 'region', 'country', 'network_operator',
               'pid', 'advertiser', 'advertiser_id', 'periodicity', 'price_point', cadence || '01']), false) AS complete
    FROM headers)"""

IMPORT_STAGED_EXTRACTS = rf"""
WITH {_FILE_CTES},
texts AS (
    SELECT file_name, line_no, cadence, len(fields) IS DISTINCT FROM len(names) AS bad_width,
           {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in ATTRIBUTES.split(", "))},
           fields[list_position(names, 'tracking_id')] AS tracking_id,
           fields[list_position(names, 'joined_date')] AS joined_date,
           fields[list_position(names, 'joined_' || cadence)] AS vintage,
           fields[list_position(names, cadence || '01')] AS first_amount,
           [fields[list_position(names, name)] FOR name IN payment_names] AS payments
    FROM split JOIN files USING (file_name) WHERE complete AND NOT is_header),
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN bad_width THEN 'bad_width'
        WHEN list_count([tracking_id, vintage, pid, advertiser_id]) < 4 THEN 'missing'
        WHEN len([text FOR text IN [vintage, pid, advertiser_id]
                  IF NOT regexp_full_match(text, '[+-]?\d+') OR try_cast(text AS BIGINT) IS NULL]) > 0
          OR len([text FOR text IN list_append(payments, price_point)
                  IF NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  OR isinf(try_cast(text AS DOUBLE))]) > 0
          OR joined_date <> coalesce(strftime(try_cast(joined_date AS DATE), '%Y-%m-%d'), '') THEN 'bad_type'
        ELSE 'ok' END AS status
    FROM texts)
SELECT file_name, line_no, cadence, status, tracking_id, joined_date::DATE AS joined_date, vintage::BIGINT AS vintage,
       region, country, network_operator, pid::BIGINT AS pid, advertiser, advertiser_id::BIGINT AS advertiser_id,
       periodicity, price_point::DOUBLE AS price_point, first_amount::DOUBLE AS first_amount,
       coalesce(list_sum([text::DOUBLE FOR text IN payments]), 0) AS total_amount
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, cadence, status FROM judged WHERE status <> 'ok'"""

STAGED_FILE_CHECK = f"""
WITH {_FILE_CTES},
tallies AS (
    SELECT file_name, count(line_no) AS data_lines, any_value(len(payment_names))::INT AS period_columns,
           count(*) FILTER (status <> 'ok') AS bad_lines, min(line_no) FILTER (status <> 'ok') AS first_bad_line
    FROM files LEFT JOIN ({IMPORT_STAGED_EXTRACTS}) USING (file_name)
    WHERE complete AND NOT contains(header, 'Code: ') GROUP BY file_name)
SELECT file_name,
       CASE WHEN contains(header, 'Code: ') THEN 'source_error' WHEN NOT complete THEN 'missing_columns'
            WHEN data_lines = 0 THEN 'empty' WHEN bad_lines > 0 THEN 'bad_rows' ELSE 'accepted' END AS verdict,
       data_lines, period_columns, bad_lines, first_bad_line
FROM files LEFT JOIN tallies USING (file_name)"""

LATE_BILL_SHIFT = f"""
SELECT tracking_id, vintage AS joined_week,
       {", ".join(f"payments[{period}] AS week{period:02d}" for period in WEEKLY.periods)}
FROM ({sql.shift_late_payments(sql.subscribers(WEEKLY))})"""

PAYMENTS_LONG = f"""
SELECT tracking_id, vintage AS joined_month, printf('month%02d', period) AS period_label, period,
       {sql.period_start(MONTHLY)} AS period_start, payments[period] AS amount,
       coalesce(list_sum(payments[1:period]), 0) AS amount_to_date
FROM (SELECT *, unnest(range(1, 13))::INT AS period FROM ({sql.subscribers(MONTHLY)}))"""

VINTAGE_CALENDAR_AUDIT = sql.union_cadences(lambda cadence: f"""
    SELECT joined_date, vintage, count(*) AS row_count,
           strftime(joined_date, '{"%G%V" if cadence == WEEKLY else "%Y%m"}')::BIGINT AS expected_vintage,
           vintage = expected_vintage AS agrees,
           (max(vintage) OVER () // 100 - vintage // 100) * {cadence.horizon}
               + max(vintage) OVER () % 100 - vintage % 100 AS age,
           joined_date + (7 - isodow(joined_date))::INT AS first_run_as_of
    FROM ({sql.subscribers(cadence)}) GROUP BY joined_date, vintage""")

EXTRACT_QUALITY_PROFILE = sql.union_cadences(lambda cadence: f"""
    SELECT vintage, count(*) AS row_count, count(DISTINCT tracking_id) AS distinct_ids,
           count(*) - count(DISTINCT subscriber) AS copies,
           count(*) FILTER (NOT ({sql.all_not_null(TEXT_KEYS)})) AS null_key_rows,
           count(*) FILTER (payments[1] IS NULL) AS null_first_rows,
           count(*) FILTER (payments[1] = 0) AS zero_first_rows,
           count(*) FILTER (list_min([if(paid IS NULL, t, NULL) FOR paid, t IN payments])
                            < list_max([if(paid IS NULL, NULL, t) FOR paid, t IN payments])) AS gap_rows,
           count(*) FILTER (list_position(payments, 0) < list_max([if(paid > 0, t, 0) FOR paid, t IN payments]))
               AS resumed_rows,
           count(*) FILTER (list_min(payments) < 0) AS refund_rows
    FROM ({sql.subscribers(cadence)}) subscriber GROUP BY vintage""")

REPEATED_ID_QUARANTINE = sql.union_cadences(
    lambda cadence: f"""
    SELECT tracking_id, count(*) AS row_count, count(DISTINCT subscriber) AS versions,
           count(DISTINCT (region, {SEGMENT})) AS segments, min(joined_date) AS first_joined,
           max(joined_date) AS last_joined, if(versions = 1, 'collapsed', 'quarantined') AS action
    FROM ({sql.subscribers(cadence)}) subscriber GROUP BY tracking_id HAVING count(*) > 1"""
)

COLLECTION_OUTAGES = f"""
WITH weeks AS (
    SELECT country, network_operator, date_trunc('week', {sql.period_start(WEEKLY)})::DATE AS week_start,
           count(*) AS renewals, count(*) FILTER (payments[period] > 0) AS paid, avg(payments[period - 1]) AS usual
    FROM (SELECT *, unnest(range(2, 53)) AS period FROM ({sql.subscribers(WEEKLY)}))
    WHERE {sql.all_not_null("country, network_operator")} AND payments[period] IS NOT NULL AND payments[period - 1] > 0
    GROUP BY ALL),
compared AS (
    SELECT *, renewals * sum(paid) OVER earlier AS due, sum(renewals) OVER earlier AS base FROM weeks
    WINDOW earlier AS (
        PARTITION BY country, network_operator ORDER BY week_start
        RANGE BETWEEN INTERVAL 56 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING))
SELECT country, network_operator, week_start, renewals, paid, due / base AS expected,
       coalesce(due >= 10 * base AND 2 * paid * base < due, false) AS outage,
       if(outage, (expected - paid) * usual, 0) AS lost_revenue
FROM compared"""

UNIFY_ADVERTISER_NAMES = """
WITH named AS (
    SELECT *, nfc_normalize(lower(trim(advertiser, ' '))) AS family FROM (
        SELECT advertiser, advertiser_id, 'subscriber' AS kind FROM weekly_subscribers
        UNION ALL SELECT advertiser, advertiser_id, 'subscriber' FROM monthly_subscribers
        UNION ALL SELECT advertiser, NULL, 'cost' FROM payout_costs
        UNION ALL SELECT advertiser, NULL, 'signup' FROM signup_counts)
    WHERE advertiser IS NOT NULL)
SELECT advertiser, first(advertiser) OVER (PARTITION BY family ORDER BY count(*) DESC, advertiser) AS unified_name,
       count(*) FILTER (kind = 'subscriber') AS subscriber_rows, count(*) FILTER (kind = 'cost') AS cost_rows,
       count(*) FILTER (kind = 'signup') AS signup_rows, family_ids
FROM named JOIN (SELECT family, count(DISTINCT advertiser_id) AS family_ids FROM named GROUP BY family) USING (family)
GROUP BY advertiser, family, family_ids"""
