"""DuckDB reference queries for the reports in `cohortcast.queries.estimates` that SQL can compute exactly."""

from cohortcast.queries.common_sql import SEGMENT
from cohortcast.queries.models_sql import TRAIN_WEEKLY_MODEL

# Isotonic regression using the min-max formula over the weighted means of all intervals containing each period.
MONOTONE_CURVES = f"""
WITH summed AS (
    SELECT *, row_number() OVER earlier AS place, sum(weight * rate) OVER earlier AS mass,
           sum(weight) OVER earlier AS size
    FROM ({TRAIN_WEEKLY_MODEL}) WHERE weight > 0 WINDOW earlier AS (PARTITION BY depth, {SEGMENT} ORDER BY period)),
listed AS (
    SELECT *, list_prepend(0, list(mass) OVER curve) AS masses, list_prepend(0, list(size) OVER curve) AS sizes
    FROM summed
    WINDOW curve AS (PARTITION BY depth, {SEGMENT} ORDER BY period
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT depth, {SEGMENT}, period, rate, weight,
       list_min([list_max([(masses[stop] - masses[start]) / (sizes[stop] - sizes[start])
                           FOR stop IN range(place + 1, len(sizes) + 1)])
                 FOR start IN range(1, place + 1)]) AS smooth_rate
FROM listed"""
