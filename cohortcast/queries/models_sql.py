"""DuckDB SQL equivalents of the queries in `cohortcast.queries.models`."""

from cohortcast.config import MONTHLY, WEEKLY
from cohortcast.queries import common_sql as sql
from cohortcast.queries.common import AS_OF, BACKTEST_LATEST_DAY, RUN_DATE
from cohortcast.queries.common_sql import SEGMENT
from cohortcast.queries.extracts_sql import COLLECTION_OUTAGES

_WEEKLY = sql.subscribers(WEEKLY)
_MONTHLY = sql.subscribers(MONTHLY)

TRAIN_WEEKLY_MODEL = sql.model(_WEEKLY, WEEKLY)
TRAIN_MONTHLY_MODEL = sql.model(_MONTHLY, MONTHLY)
TRAIN_DIRECT_MODEL = sql.model(_WEEKLY, WEEKLY, estimator="direct")
TRAIN_LATE_BILL_MODEL = sql.model(sql.shift_late_payments(_WEEKLY), WEEKLY)
TRAIN_SUPPLIED_AGE_MODEL = sql.model(
    _WEEKLY,
    WEEKLY,
    row_age=f"floor((DATE '{RUN_DATE}' - joined_date) / 7)",
    recruiting_only=False,
)
TRAIN_CUSTOM_LEVELS = sql.model(
    _MONTHLY, MONTHLY, levels=("country", "pid", "advertiser_id"), multiplier="depth"
)

_WITHOUT_OUTAGES = f"""
SELECT * EXCLUDE (outages) REPLACE ([
    if(t > 1 AND list_contains(outages, date_trunc('week', {sql.period_start(WEEKLY, "t")})::DATE), NULL, paid)
    FOR paid, t IN payments] AS payments)
FROM ({_WEEKLY}) LEFT JOIN (
    SELECT country, network_operator, list(week_start) AS outages FROM ({COLLECTION_OUTAGES}) WHERE outage GROUP BY ALL
) USING (country, network_operator)"""
TRAIN_WITHOUT_OUTAGES = sql.model(_WITHOUT_OUTAGES, WEEKLY, estimator="direct")

MODEL_WIDE_EXPORT = f"""
SELECT ['country', 'country+network_operator', 'country+network_operator+advertiser'][depth] AS level_name, {SEGMENT},
       {", ".join(f"max(weight) FILTER (period = {t}) AS weight{t:02d}" for t in MONTHLY.later_periods)},
       1::DOUBLE AS rate_month01_cum,
       {", ".join(f"max(rate) FILTER (period = {t}) AS rate_month{t:02d}_cum" for t in MONTHLY.later_periods)}
FROM ({TRAIN_MONTHLY_MODEL}) GROUP BY depth, {SEGMENT}"""

DAMP_SMALL_SEGMENTS = f"""
WITH counted AS (SELECT *, (weight / pow(10, depth))::BIGINT AS subscribers FROM ({TRAIN_WEEKLY_MODEL}))
SELECT depth, {SEGMENT}, period, rate, subscribers,
       max(subscribers) FILTER (depth = 1) OVER (PARTITION BY country, period) AS country_subscribers,
       coalesce(10 * subscribers < country_subscribers, false) AS damped, if(damped, weight / 100, weight) AS weight
FROM counted"""

MODEL_DRIFT = f"""
WITH paired AS (
    SELECT depth, {SEGMENT}, period, max(old_rate) AS old_rate, max(new_rate) AS new_rate
    FROM (SELECT *, rate AS old_rate FROM ({sql.model(sql.known_as_of(WEEKLY, BACKTEST_LATEST_DAY), WEEKLY)})
          UNION ALL BY NAME
          SELECT *, rate AS new_rate FROM ({sql.model(sql.known_as_of(WEEKLY, AS_OF), WEEKLY)}))
    GROUP BY ALL)
SELECT depth, {SEGMENT},
       CASE WHEN count(new_rate) = 0 THEN 'old' WHEN count(old_rate) = 0 THEN 'new' ELSE 'both' END AS presence,
       1 + sum(old_rate) AS old_lifetime, 1 + sum(new_rate) AS new_lifetime,
       max(abs(new_rate - old_rate)) AS largest_shift
FROM paired GROUP BY ALL"""

MODEL_SUPPORT = f"""
WITH by_period AS (
    SELECT depth, {SEGMENT}, period, count(*) AS cells, sum(n)::BIGINT AS subscribers, min(age) AS youngest_age,
           count(*) FILTER (imputed) AS imputed_cells, bool_or(eligible) AS supported,
           count(chained) FILTER (eligible) AS defined
    FROM ({sql.cells(_WEEKLY, WEEKLY)}) GROUP BY ALL),
evidence AS (
    SELECT * EXCLUDE (period, supported, defined), count(*) FILTER (supported) AS supported_periods,
           count(*) FILTER (supported AND defined = 0) AS blind_periods
    FROM by_period GROUP BY ALL)
SELECT evidence.*, trained.period IS NOT NULL AS kept
FROM evidence LEFT JOIN (SELECT * FROM ({TRAIN_WEEKLY_MODEL}) WHERE period = 2) trained
ON {sql.same("evidence", "trained", f"depth, {SEGMENT}")}"""

COHORT_RETENTION = f"""
SELECT depth, {SEGMENT}, vintage AS joined_month, period, imputed, mean AS mean_amount, step AS step_retention,
       direct AS direct_survival, chained AS chained_survival
FROM ({sql.cells(_MONTHLY, MONTHLY)})"""

COHORT_TRIANGLE = f"""
SELECT country, network_operator, vintage AS joined_week, period, count(*) AS observed,
       count(*) FILTER (payment > 0) AS payers, sum(payment) AS revenue, avg(payment) AS mean_amount,
       sum(avg(payment)) OVER (PARTITION BY country, network_operator, vintage ORDER BY period) AS value_to_date
FROM ({sql.payments(_WEEKLY)}) WHERE {sql.all_not_null("country, network_operator, payment")}
GROUP BY country, network_operator, vintage, period"""

REFIT_REGION_PRIORS = f"""
WITH seen AS (
    SELECT region, period, count(payment + first_payment) AS pairs,
           sum(payment) FILTER (first_payment IS NOT NULL)
               / nullif(sum(first_payment) FILTER (payment IS NOT NULL), 0) AS observed_rate
    FROM ({sql.payments(_WEEKLY)}) WHERE region IS NOT NULL AND period >= 2 GROUP BY ALL)
SELECT region, period, coalesce(pairs, 0) AS observed, observed_rate, rate AS prior_rate, weight AS prior_weight,
       CASE WHEN rate + weight IS NULL THEN observed_rate
            WHEN observed_rate IS NULL THEN if(weight = 0, NULL, rate)
            ELSE (observed_rate * pairs + rate * weight) / nullif(pairs + weight, 0) END AS proposed_rate
FROM seen FULL JOIN ({sql.priors(WEEKLY)}) USING (region, period)"""
