"""DuckDB SQL equivalents of the queries in `cohortcast.queries.ledger`."""

from cohortcast.config import DAILY, LEVELS, MONTHLY, WEEKLY, Cadence
from cohortcast.queries import common_sql as sql
from cohortcast.queries.common import AS_OF, DATA_END, RUN_DATE
from cohortcast.queries.common_sql import ATTRIBUTES, COHORT, SEGMENT, TEXT_KEYS
from cohortcast.queries.forecasts_sql import segment_value

DISTINCT_CHARGES = "(SELECT DISTINCT * FROM ledger_charges)"
_AMOUNTS = f"(SELECT * EXCLUDE (network_operator) FROM {DISTINCT_CHARGES})"

LEDGER_PAYMENT_MERGE = f"""
SELECT tracking_id, count(*) AS attempts, count(*) FILTER (amount > 0) AS payments,
       coalesce(sum(amount), 0) AS net_amount, min(charged_at::DATE) FILTER (amount > 0) AS first_paid_on,
       max(charged_at::DATE) FILTER (amount > 0) AS last_paid_on,
       first(amount ORDER BY charged_at, charge_id) FILTER (amount > 0) AS first_amount
FROM {DISTINCT_CHARGES} WHERE tracking_id IS NOT NULL GROUP BY tracking_id"""


def _extract_sql(cadence: Cadence, plan_filter: str, vintage_expr: str) -> str:
    period_starts = [
        sql.period_start(cadence, str(period))
        for period in range(1, cadence.horizon + 2)
    ]
    payment_exprs = ", ".join(
        f"""if({start} > DATE '{AS_OF}', NULL,
               coalesce(sum(amount) FILTER (charged_at >= {start} AND charged_at < {end}), 0)) AS {name}"""
        for name, start, end in zip(
            cadence.payment_columns, period_starts, period_starts[1:]
        )
    )
    return f"""
    SELECT tracking_id, joined_date, {vintage_expr} AS {cadence.vintage_column}, {ATTRIBUTES}, {payment_exprs}
    FROM (SELECT *, joined_at::DATE AS joined_date FROM ledger_subscriptions) JOIN {_AMOUNTS} USING (tracking_id)
    WHERE {plan_filter} AND greatest(joined_at, charged_at, received_at)::DATE <= DATE '{AS_OF}'
    GROUP BY tracking_id, joined_date, {ATTRIBUTES} HAVING max(amount) > 0"""


LEDGER_WEEKLY_EXTRACT = _extract_sql(
    WEEKLY, "upper(periodicity) IS DISTINCT FROM 'MONTH'", "yearweek(joined_date)"
)
LEDGER_MONTHLY_EXTRACT = _extract_sql(
    MONTHLY, "upper(periodicity) = 'MONTH'", "strftime(joined_date, '%Y%m')::BIGINT"
)

LEDGER_BILLING_AUDIT = f"""
WITH made AS (
    SELECT tracking_id, charged_at, coalesce(amount, 0) AS amount FROM {_AMOUNTS} WHERE charged_at < DATE '{RUN_DATE}'),
steps AS (
    SELECT *, unnest(range(greatest(DATE '{RUN_DATE}' - joined_at::DATE, 0)))::INT AS elapsed,
           CASE upper(periodicity) WHEN 'DAY' THEN to_days(1) WHEN 'WEEK' THEN to_days(7) WHEN 'MONTH' THEN to_months(1)
           END AS step
    FROM ledger_subscriptions),
due AS (
    SELECT tracking_id, price_point, joined_at + step * elapsed AS begins, joined_at + step * (elapsed + 1) AS ends
    FROM steps WHERE begins < DATE '{RUN_DATE}' AND (cancelled_at IS NULL OR begins < cancelled_at)),
periods AS (
    SELECT due.tracking_id, sum(amount) AS amount
    FROM due LEFT JOIN made ON due.tracking_id = made.tracking_id AND charged_at >= begins AND charged_at < ends
    GROUP BY due.tracking_id, begins)
SELECT tracking_id, count(periods.tracking_id) AS due_periods, due_periods - count(amount) AS unattempted_periods,
       count(*) FILTER (amount <= 1e-6) AS unpaid_periods,
       count(*) FILTER (amount > price_point + 1e-6) AS overcharged_periods, due_periods * price_point AS due_amount,
       coalesce(sum(amount), 0) AS collected, coalesce(total, 0) - collected AS outside_amount
FROM ledger_subscriptions LEFT JOIN periods USING (tracking_id)
LEFT JOIN (SELECT tracking_id, sum(amount) AS total FROM made GROUP BY ALL) USING (tracking_id)
GROUP BY tracking_id, price_point, total"""

_DAILY_SUBSCRIBERS = f"""
WITH days AS (
    SELECT tracking_id, {TEXT_KEYS}, joined_at::DATE AS vintage, joined_at::DATE + unnest(range(365))::INT AS day
    FROM ledger_subscriptions
    WHERE periodicity = 'DAY' AND tracking_id IN (SELECT tracking_id FROM ledger_charges WHERE amount > 0)),
charged AS (SELECT tracking_id, charged_at::DATE AS day, sum(amount) AS amount FROM {_AMOUNTS} GROUP BY ALL)
SELECT tracking_id, {COHORT}, list(if(day > DATE '{DATA_END}', NULL, coalesce(amount, 0)) ORDER BY day) AS payments
FROM days LEFT JOIN charged USING (tracking_id, day) GROUP BY tracking_id, {COHORT}"""

TRAIN_DAILY_MODEL = sql.model(_DAILY_SUBSCRIBERS, DAILY)

_DAYS_FROM_FIRST_PAYMENT = f"""
WITH charged AS (
    SELECT tracking_id, charged_at::DATE AS day, sum(amount) AS net, sum(amount) FILTER (amount > 0) AS paid
    FROM {_AMOUNTS} WHERE charged_at::DATE <= DATE '{DATA_END}' GROUP BY ALL),
days AS (
    SELECT tracking_id, {TEXT_KEYS}, strftime(joined_at, '%Y%m%d')::BIGINT AS vintage, opened,
           opened + unnest(range(365))::INT AS day
    FROM ledger_subscriptions
    JOIN (SELECT tracking_id, min(day) AS opened FROM charged WHERE paid > 0 GROUP BY ALL) USING (tracking_id)
    WHERE upper(periodicity) = 'DAY')
SELECT tracking_id, {COHORT},
       list(if(day > DATE '{DATA_END}', NULL, if(day = opened, paid, coalesce(net, 0))) ORDER BY day) AS payments
FROM days LEFT JOIN charged USING (tracking_id, day) GROUP BY tracking_id, {COHORT}"""

_POOLED_DAILY_CURVES = f"""
SELECT {len(LEVELS)} - bit_count(grouping({SEGMENT})) AS depth, {SEGMENT}, period,
       sum(payment) / sum(first_payment) AS rate, count(*) * pow(10, depth) AS weight
FROM ({sql.payments("FROM daily_plans")}) WHERE period >= 2 AND payment IS NOT NULL
GROUP BY period, ROLLUP ({SEGMENT})"""

DAILY_SEGMENT_VALUE = f"""
WITH daily_plans AS MATERIALIZED ({_DAYS_FROM_FIRST_PAYMENT})
FROM ({segment_value(sql.rows_with_forecast("FROM daily_plans", _POOLED_DAILY_CURVES, DAILY))})"""

SUBSCRIPTION_TERMS = f"""
SELECT *, coalesce(cancelled_at::DATE <= DATE '{DATA_END}', false) AS is_cancelled,
       if(is_cancelled, cancelled_at::DATE, DATE '{DATA_END}') - joined_at::DATE + 1 AS days,
       (days - 1) // 7 + 1 AS last_week
FROM ledger_subscriptions WHERE days >= 1"""

SUBSCRIPTION_SURVIVAL = f"""
WITH weeks AS (
    SELECT country, periodicity, week_no, count(*) AS at_risk,
           count(*) FILTER (is_cancelled AND week_no = last_week) AS cancelled
    FROM (SELECT *, unnest(range(1, last_week + 1))::INT AS week_no FROM ({SUBSCRIPTION_TERMS})) GROUP BY ALL)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY country, periodicity ORDER BY week_no) AS survival
FROM weeks"""
