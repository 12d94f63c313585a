"""DuckDB SQL batch queries that reproduce the final results of `cohortcast.queries.streams`."""

from cohortcast.config import WEEKLY
from cohortcast.queries import common_sql as sql
from cohortcast.queries.common_sql import SEGMENT
from cohortcast.queries.ledger_sql import DISTINCT_CHARGES
from cohortcast.queries.models_sql import TRAIN_MONTHLY_MODEL, TRAIN_WEEKLY_MODEL

STREAM_MODEL_UPDATE = TRAIN_MONTHLY_MODEL

STREAM_SUBSCRIBER_SCORES = f"""
WITH arrivals AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, tracking_id, joined_week, region, {SEGMENT},
           coalesce(week01, 0) AS first_amount
    FROM weekly_subscribers),
blends AS (
    SELECT row_no, sum(rate * weight) / nullif(sum(weight), 0) AS blend,
           max(list_position(['region', 'country', 'network_operator', 'advertiser'], source)) - 1 AS deepest
    FROM ({sql.sources("FROM arrivals", TRAIN_WEEKLY_MODEL, WEEKLY)}) GROUP BY row_no, period)
SELECT tracking_id, joined_week, first_amount, max(deepest)::INT AS deepest_source,
       first_amount * (1 + coalesce(sum(blend), 0)) AS forecast_value
FROM arrivals LEFT JOIN blends USING (row_no) GROUP BY row_no, tracking_id, joined_week, first_amount"""

STREAM_COHORT_REVENUE = f"""
SELECT yearweek(joined_at) AS joined_week, country, signup.network_operator,
       ((charged_at::DATE - joined_at::DATE) // 7 + 1)::INT AS period, count(*) AS attempts,
       count(*) FILTER (amount > 0) AS payments, coalesce(sum(amount), 0) AS revenue
FROM ledger_subscriptions signup JOIN {DISTINCT_CHARGES} USING (tracking_id)
WHERE charged_at::DATE - joined_at::DATE BETWEEN 0 AND 363 GROUP BY ALL"""

STREAM_OPERATOR_BILLING = f"""
SELECT network_operator, charged_at::DATE AS charged_on, count(*) FILTER (NOT late) AS attempts,
       count(*) FILTER (NOT late AND amount > 0) AS payments, coalesce(sum(amount) FILTER (NOT late), 0) AS revenue,
       payments / nullif(attempts, 0) AS success_rate, count(*) FILTER (late) AS late_charges
FROM (SELECT *, received_at > charged_at + INTERVAL 168 HOUR AS late FROM {DISTINCT_CHARGES})
GROUP BY network_operator, charged_on"""

STREAM_PAYMENT_SPELLS = f"""
WITH gaps AS (
    SELECT *, charged_at > lag(charged_at) OVER (PARTITION BY tracking_id ORDER BY charged_at)
                           + INTERVAL 840 HOUR AS opens
    FROM {DISTINCT_CHARGES} WHERE amount > 0 AND tracking_id IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tracking_id ORDER BY charged_at) AS spell FROM gaps)
SELECT tracking_id, min(charged_at)::DATE AS first_paid_on, max(charged_at)::DATE AS last_paid_on,
       count(*) AS payments, sum(amount) AS revenue
FROM numbered GROUP BY tracking_id, spell"""

STREAM_INITIAL_BILLING = """
SELECT tracking_id, yearweek(joined_at) AS joined_week, country, signup.network_operator, advertiser, charge_id,
       amount AS first_amount, (epoch_us(charged_at) - epoch_us(joined_at)) // 1000000 AS wait_seconds
FROM ledger_subscriptions signup JOIN ledger_charges USING (tracking_id)
WHERE amount > 0 AND charged_at BETWEEN joined_at AND joined_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY charged_at, charge_id) = 1"""
