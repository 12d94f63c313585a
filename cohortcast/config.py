"""Billing cadences, model settings and table key columns."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_MODEL_NAME = "final-curves"

# Segment hierarchy used for training, from coarse to fine.
LEVELS = ("country", "network_operator", "advertiser")
# A forecast curve depends only on these columns.
SEGMENT_KEYS = ("region", *LEVELS)
# Reports and published curves have one row or curve per cohort.
COHORT_KEYS = (
    "vintage",
    "region",
    "country",
    "network_operator",
    "advertiser",
    "periodicity",
)
# The curve catalog is also keyed by product and advertiser account.
CATALOG_KEYS = (
    "vintage",
    "region",
    "country",
    "network_operator",
    "pid",
    "advertiser",
    "advertiser_id",
    "periodicity",
)

ESTIMATORS = ("chained", "direct")


@dataclass(frozen=True)
class Cadence:
    """A billing frequency.

    Attributes:
        name: 'day', 'week' or 'month'; also the prefix of the payment columns.
        horizon: Number of billing periods in a subscriber's first year.
        recent_span: In the first half of the year, period t is estimated only from cohorts aged t to
            t + recent_span, so that early retention reflects current market conditions.
    """

    name: str
    horizon: int
    recent_span: int

    @property
    def recent_until(self) -> int:
        """The last period that is estimated from recent cohorts only."""
        return (self.horizon + 1) // 2

    @property
    def periods(self) -> range:
        return range(1, self.horizon + 1)

    @property
    def later_periods(self) -> range:
        """The forecast periods: all but the first."""
        return range(2, self.horizon + 1)

    @property
    def vintage_column(self) -> str:
        return f"joined_{self.name}"

    @property
    def payment_columns(self) -> list[str]:
        return [f"{self.name}{period:02d}" for period in self.periods]

    @property
    def first_payment(self) -> str:
        return self.payment_columns[0]

    @property
    def last_payment(self) -> str:
        return self.payment_columns[-1]

    @property
    def rate_columns(self) -> list[str]:
        """Rate column names for the forecast periods in wide-format priors and model exports."""
        return [f"rate_{self.name}{period:02d}_cum" for period in self.later_periods]

    @property
    def weight_columns(self) -> list[str]:
        """Weight column names for the forecast periods in wide-format priors and model exports."""
        return [f"weight{period:02d}" for period in self.later_periods]

    @property
    def final_rate_columns(self) -> list[str]:
        """Blended rate column names for the forecast periods in wide-format forecasts and catalogs."""
        return [f"rate{period:02d}final" for period in self.later_periods]


DAILY = Cadence("day", horizon=365, recent_span=4)
WEEKLY = Cadence("week", horizon=52, recent_span=4)
MONTHLY = Cadence("month", horizon=12, recent_span=1)

CADENCES = {cadence.name: cadence for cadence in (DAILY, WEEKLY, MONTHLY)}
# The cadences that are delivered as extracts and have serving tables.
SERVED_CADENCES = (WEEKLY, MONTHLY)


@dataclass(frozen=True)
class ModelSpec:
    """Training configuration for retention curves.

    Attributes:
        levels: Segment columns from coarse to fine; depth d groups by the first d of them.
        multipliers: Weight of one subscriber at each depth. Deeper levels get more weight in the blend.
        estimator: 'chained' truncates a cohort's curve after its first period without revenue; 'direct' does not.
        recruiting_only: Keep only segments that are still acquiring subscribers, i.e. have a cohort recent enough
            for the earliest period that can be estimated. If false, every segment with a usable cohort is kept.
        shift_late_bills: Shift each row's payments left to remove gaps, so late payments are not treated as churn.
        age_column: Input column with each row's age in periods. By default, age is derived from the vintage.
    """

    levels: tuple[str, ...] = LEVELS
    multipliers: tuple[float, ...] = (10, 100, 1000)
    estimator: str = "chained"
    recruiting_only: bool = True
    shift_late_bills: bool = False
    age_column: str | None = None

    def __post_init__(self) -> None:
        if not self.levels or len(set(self.levels)) != len(self.levels):
            raise ValueError(
                f"levels must be one or more different columns, got {self.levels}"
            )
        if len(self.multipliers) != len(self.levels):
            raise ValueError(
                f"{len(self.levels)} levels need as many multipliers, got {self.multipliers}"
            )
        if self.estimator not in ESTIMATORS:
            raise ValueError(
                f"estimator must be one of {ESTIMATORS}, got {self.estimator!r}"
            )


DEFAULT_SPEC = ModelSpec()
