"""Monthly test data small enough to calculate the expected results by hand as exact fractions."""

from __future__ import annotations

from cohortcast.config import MONTHLY
from tests.support import subscriber

O2 = {"network_operator": "o2", "advertiser": "y"}
O3 = {"network_operator": "o3", "advertiser": "z"}

TRAINING = [
    subscriber(MONTHLY, "too old for period 2", "2021-01-05", [10, 8, 4, 2]),
    subscriber(MONTHLY, "a zero counts in the mean", "2021-01-05", [10, 4, 2, 0]),
    subscriber(MONTHLY, "broken chain", "2021-02-05", [10, 0, 5]),
    subscriber(MONTHLY, "plain", "2021-02-05", [20, 10, 5], **O2),
    subscriber(MONTHLY, "imputed first mean", "2021-03-05", [0, 4]),
    subscriber(MONTHLY, "no longer recruiting", "2021-01-05", [10, 9, 9, 7], **O3),
    subscriber(MONTHLY, "sets the newest vintage", "2021-05-05", [10]),
]

PRIORS = [
    {
        "region": "R1",
        **dict(zip(MONTHLY.rate_columns, [1 / 2, 1 / 4, 1 / 8])),
        **dict(zip(MONTHLY.weight_columns, [100, 100, 100])),
    }
]

SCORING = [
    subscriber(MONTHLY, "p1", "2021-05-05", [10]),
    subscriber(MONTHLY, "p2", "2021-05-05", [20]),
    subscriber(MONTHLY, "p3", "2021-05-05", [10], **O3),
    subscriber(MONTHLY, "p4", "2021-05-05", [8], country="BB"),
    subscriber(MONTHLY, "p5", "2021-05-05", [5], region="R2", country="CC"),
    subscriber(MONTHLY, "p6", "2021-05-05", [0], **O2),
]

COSTS = [
    {"network_operator": "o1", "advertiser": "x", "country": "AA", "payout": 0.5},
    {"network_operator": "o1", "advertiser": "x", "country": "AA", "payout": 0.7},
    {"network_operator": "o9", "advertiser": "z", "country": "AA", "payout": 0.3},
    {"network_operator": "o9", "advertiser": "q", "country": "BB", "payout": 0.4},
]
