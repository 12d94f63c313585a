"""Test reports against hand-calculated results on small tables. All rows are synthetic."""

from datetime import date
from itertools import accumulate

import pytest

from cohortcast.cli import get_report_registry
from cohortcast.config import MONTHLY, WEEKLY
from tests.support import (
    DEFAULT_ATTRIBUTES,
    make_charge,
    collect_sorted,
    subscriber,
    make_subscription,
    write_tables,
)
from tests.worked_example import TRAINING


def weekly(*args, **attributes):
    return subscriber(WEEKLY, *args, **attributes)


def day(month_day):
    return date.fromisoformat(f"2021-{month_day}")


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given tables, filters it and collects the selected columns."""

    def run_report(name, tables, columns, condition="true"):
        write_tables(tmp_path, **tables)
        return collect_sorted(
            get_report_registry()[name](spark, str(tmp_path)).filter(condition),
            *columns.split(),
        )

    return run_report


# Only "a" has enough history for training: rate 1/2 at period 2, with weights 10, 100 and 1000. The prior contributes
# 1/4 with weight 110, and is the only source at period 3 (1/8). Advertiser y has no advertiser-level curve, so its
# lifetime is 1 + 3/8 + 1/8.
EXPECTED_RATE = (1110 / 2 + 110 / 4) / 1220
EXPECTED_LIFETIME = 1 + EXPECTED_RATE + 1 / 8
VALUE_TABLES = {
    "weekly_subscribers": [
        weekly("a", "2021-02-22", [4, 2]),
        *[weekly("b", "2021-03-08", [8])] * 2,
        weekly("c", "2021-03-10", [2], advertiser="y"),
        weekly("d", "2021-03-10", [6], advertiser=None),
    ],
    "weekly_priors": [
        dict(
            region="R1",
            rate_week02_cum=1 / 4,
            weight02=110,
            rate_week03_cum=1 / 8,
            weight03=1,
        )
    ],
    "payout_costs": [{**DEFAULT_ATTRIBUTES, "payout": 0.5}],
    "signup_counts": [
        {**DEFAULT_ATTRIBUTES, "joined_week": week, "joins": signups}
        for week, signups in [
            (202108, 2),
            (202108, 2),
            (202108, None),
            (202109, 5),
            (202110, 0),
        ]
    ],
}


def test_value_reconciliation(report):
    columns = "vintage row_count unkeyed_rows surplus_rows reported_value unkeyed_value surplus_value"
    assert report("value_reconciliation", VALUE_TABLES, columns) == approx_rows(
        (202108, 1, 0, 0, 4 * EXPECTED_LIFETIME, 0, 0),
        (202110, 4, 1, 1, 16 * EXPECTED_LIFETIME + 3, 9, 8 * EXPECTED_LIFETIME),
    )


def test_restate_cohort_value(report):
    columns = "vintage advertiser volume collected forecast_to_date remaining restated_amount maxcpa restated_maxcpa"
    assert report("restate_cohort_value", VALUE_TABLES, columns) == approx_rows(
        (
            202108,
            "x",
            1,
            6,
            4 + 4 * EXPECTED_RATE,
            0.5,
            6.5,
            2 * EXPECTED_LIFETIME,
            3.25,
        ),
        (
            202110,
            "x",
            1,
            16,
            16,
            16 * EXPECTED_RATE + 2,
            16 * EXPECTED_LIFETIME,
            8 * EXPECTED_LIFETIME,
            8 * EXPECTED_LIFETIME,
        ),
        (202110, "y", 1, 2, 2, 1, 3, 1.5, 1.5),
    )


def test_top_advertisers(report):
    columns = "joined_week place advertiser maxcpa previous_week previous_maxcpa"
    assert report("top_advertisers", VALUE_TABLES, columns) == approx_rows(
        (202108, 1, "x", 2 * EXPECTED_LIFETIME, None, None),
        (202110, 1, "x", 8 * EXPECTED_LIFETIME, 202108, 2 * EXPECTED_LIFETIME),
        (202110, 2, "y", 1.5, None, None),
    )


def test_payback_periods(report):
    columns = "joined_week price first_year_earnings payback_period"
    assert report(
        "payback_periods", VALUE_TABLES, columns, "advertiser = 'x'"
    ) == approx_rows(
        *(
            (202108, price, 2 * EXPECTED_LIFETIME, period)
            for price, period in [(2, 1), (5, None), (10, None)]
        ),
        *(
            (202110, price, 8 * EXPECTED_LIFETIME, period)
            for price, period in [(2, 1), (5, 1), (10, 2)]
        ),
    )


def test_revenue_outlook(report):
    march, *later_months = report(
        "revenue_outlook",
        VALUE_TABLES,
        "calendar_month periods_due expected_revenue expected_net",
    )
    assert march == (202103, 2 + 2 * 2 + 3 + 3, 16 / 8 + 8 / 2, 3)
    assert [sum(column) for column in zip(*later_months)][1:] == [
        48 + 2 * 50 + 51 + 51 - 12,
        0,
        0,
    ]


def test_forecast_attribution(report):
    columns = "source matched weight_share lifetime_part value_part"
    assert report(
        "forecast_attribution", VALUE_TABLES, columns, "advertiser = 'y'"
    ) == approx_rows(
        ("advertiser", False, 0, 0, 0),
        ("country", True, 10 / 220 / 51, 5 / 220, 10 / 220),
        ("network_operator", True, 100 / 220 / 51, 50 / 220, 100 / 220),
        ("region", True, 1.5 / 51, 1 / 4, 1 / 2),
    )


def test_signup_conversion(report):
    assert report(
        "signup_conversion",
        VALUE_TABLES,
        "joined_week advertiser volume joins conversion status",
    ) == [
        (202108, "x", 1, 4, 0.25, "ok"),
        (202109, "x", 0, 5, 0, "no_subscribers"),
        (202110, "x", 1, 0, None, "more_billed_than_joined"),
        (202110, "y", 1, None, None, "no_signups"),
    ]


def test_cohort_triangle(report):
    assert report(
        "cohort_triangle",
        VALUE_TABLES,
        "joined_week period observed payers revenue mean_amount value_to_date",
    ) == [
        (202108, 1, 1, 1, 4, 4, 4),
        (202108, 2, 1, 1, 2, 2, 6),
        (202110, 1, 4, 4, 24, 6, 6),
    ]


def test_model_support(report):
    columns = "depth advertiser cells subscribers youngest_age supported_periods blind_periods kept"
    assert report("model_support", VALUE_TABLES, columns) == [
        (1, None, 2, 5, 0, 1, 0, True),
        (2, None, 2, 5, 0, 1, 0, True),
        (3, "x", 2, 3, 0, 1, 0, True),
        (3, "y", 1, 1, 0, 0, 0, False),
    ]


def test_refit_region_priors(report):
    columns = "period observed observed_rate prior_rate prior_weight proposed_rate"
    assert report(
        "refit_region_priors", VALUE_TABLES, columns, "period <= 4"
    ) == approx_rows(
        (2, 1, 1 / 2, 1 / 4, 110, (1 / 2 + 110 / 4) / 111),
        (3, 0, None, 1 / 8, 1, 1 / 8),
        (4, 0, None, None, None, None),
    )


# The week 6 cohort pays 1/4, 3/4 and 1/4 of its first payment. The week 4 cohort pays 1/2 and has no later data.
MODEL_TABLES = {
    "weekly_subscribers": [
        weekly("old", "2021-01-25", [4, 2]),
        *[weekly("many", "2021-02-08", [4, 1, 3, 1])] * 11,
        weekly("few", "2021-02-08", [4, 1, 3, 1], advertiser="y"),
        weekly("new", "2021-03-08", [4]),
    ],
    "monthly_subscribers": TRAINING,
}


def test_damp_small_segments(report):
    columns = "depth advertiser subscribers country_subscribers damped weight"
    assert report("damp_small_segments", MODEL_TABLES, columns, "period = 2") == [
        (1, None, 13, 13, False, 130),
        (2, None, 13, 13, False, 1300),
        (3, "x", 12, 13, False, 12_000),
        (3, "y", 1, 13, True, 10),
    ]


def test_monotone_curves(report):
    points = report(
        "monotone_curves", MODEL_TABLES, "period rate smooth_rate", "advertiser = 'y'"
    )
    assert points == approx_rows(
        (2, 1 / 4, 1 / 2), (3, 3 / 4, 1 / 2), (4, 1 / 4, 1 / 4)
    )


def test_model_drift(report):
    columns = "advertiser presence old_lifetime new_lifetime largest_shift"
    assert report("model_drift", MODEL_TABLES, columns, "depth = 3") == [
        ("x", "both", 1.5, 1 + 3 / 8 + 3 / 4 + 1 / 4, 3 / 4),
        ("y", "new", None, 2.25, None),
    ]


def test_cohort_retention(report):
    columns = "joined_month period imputed mean_amount step_retention direct_survival chained_survival"
    condition = "advertiser = 'x' AND joined_month IN (202102, 202103) AND period < 4"
    assert report("cohort_retention", MODEL_TABLES, columns, condition) == [
        (202102, 1, False, 10, 1, 1, 1),
        (202102, 2, False, 0, 0, 0, 0),
        (202102, 3, False, 5, None, 0.5, None),
        (202103, 1, True, 10, 1, 1, 1),
        (202103, 2, True, 4, 0.4, 0.4, 0.4),
        (202103, 3, True, None, None, None, None),
    ]


def test_model_wide_export(report):
    columns = "level_name weight02 weight04 rate_month01_cum rate_month02_cum rate_month03_cum rate_month04_cum"
    assert report(
        "model_wide_export", MODEL_TABLES, columns, "network_operator = 'o2'"
    ) == [
        ("country+network_operator", 100, 0, 1, 1 / 2, 1 / 4, 0),
        ("country+network_operator+advertiser", 1000, 0, 1, 1 / 2, 1 / 4, 0),
    ]


# The January fold scores "first" using only the prior. The February fold scores "second" with the curve trained on
# "first", which has the same weight as the prior at period 2 and is the only source at period 3.
FOLD_TABLES = {
    "weekly_subscribers": [
        weekly("first", "2021-01-11", [4, 0, 2, 1]),
        weekly("second", "2021-02-08", [8, 4, 4]),
    ],
    "weekly_priors": [{"region": "R1", "rate_week02_cum": 1 / 2, "weight02": 1110}],
}


def test_backtest_accuracy(report):
    assert report(
        "backtest_accuracy",
        FOLD_TABLES,
        "as_of period predicted actual forecast_ratio mean_abs_error",
    ) == [
        (day("01-17"), 2, 2, 0, None, 2),
        (day("01-17"), 3, 0, 2, 0, 2),
        (day("01-17"), 4, 0, 1, 0, 1),
        (day("02-14"), 2, 2, 4, 0.5, 2),
        (day("02-14"), 3, 0, 4, 0, 4),
    ]


def test_estimator_comparison(report):
    assert report(
        "estimator_comparison",
        FOLD_TABLES,
        "as_of estimator buckets predicted actual weighted_error",
    ) == [
        *(
            (day("01-17"), estimator, 3, 2, 3, 5 / 3)
            for estimator in ("chained", "direct", "late_bill")
        ),
        (day("02-14"), "chained", 2, 2 + 0, 8, 6 / 8),
        (day("02-14"), "direct", 2, 2 + 4, 8, 2 / 8),
        (day("02-14"), "late_bill", 2, 4 + 2, 8, 2 / 8),
    ]


def test_level_weight_search(report):
    forecasts = {
        base: 4 * 1110 / (1110 + base + base**2 + base**3)
        for base in (1, 2, 5, 10, 20, 100)
    }
    assert report(
        "level_weight_search", FOLD_TABLES, "base weighted_error place"
    ) == approx_rows(
        *(
            (base, (5 + 8 - forecasts[base]) / 11, rank)
            for rank, base in enumerate(forecasts, start=1)
        )
    )


def test_backtest_folds(report):
    columns = "as_of first_week last_week training_rows newest_vintage known_payments scoring_rows"
    folds = report("backtest_folds", FOLD_TABLES, columns, "cadence = 'week'")
    assert folds[9:] == [
        (date(2020, 12, 20), 202048, 202051, 0, None, 0, 0),
        (day("01-17"), 202052, 202102, 1, 202102, 1, 1),
        (day("02-14"), 202103, 202106, 2, 202106, 5, 1),
        (day("03-14"), 202107, 202110, 2, 202106, 7, 0),
    ]


DATA_QUALITY_TABLES = {
    "weekly_subscribers": [
        *[weekly("copied", "2021-01-03", [0, 2])] * 2,
        weekly("copied", "2021-01-03", [None, -1], region=None),
        weekly("miskeyed", "2021-01-12", [1], joined_week=202101),
        weekly("newest", "2021-01-18", [1]),
    ],
    "monthly_subscribers": [
        subscriber(MONTHLY, "a", "2021-01-31", [2, None, -0.5, *[1] * 8])
    ],
}


def test_payments_long(report):
    rows = report(
        "payments_long",
        DATA_QUALITY_TABLES,
        "period period_label period_start amount amount_to_date",
    )
    assert rows[:3] + rows[11:] == [
        (1, "month01", day("01-31"), 2, 2),
        (2, "month02", day("02-28"), None, 2),
        (3, "month03", day("03-31"), -0.5, 1.5),
        (12, "month12", day("12-31"), None, 9.5),
    ]


def test_extract_quality_profile(report):
    columns = (
        "row_count distinct_ids copies null_key_rows null_first_rows zero_first_rows"
    )
    columns += " gap_rows resumed_rows refund_rows"
    assert report(
        "extract_quality_profile", DATA_QUALITY_TABLES, columns, "vintage = 202053"
    ) == [(3, 1, 1, 1, 1, 2, 1, 2, 1)]


def test_vintage_calendar_audit(report):
    columns = "vintage row_count expected_vintage agrees age first_run_as_of"
    assert report(
        "vintage_calendar_audit", DATA_QUALITY_TABLES, columns, "cadence = 'week'"
    ) == [
        (202053, 3, 202053, True, 2, day("01-03")),
        (202101, 1, 202102, False, 2, day("01-17")),
        (202103, 1, 202103, True, 0, day("01-24")),
    ]


def make_curve_load_rows(loads):
    """Build curve load rows in input order. Curves with a blank advertiser get an older vintage and a lifetime of 0."""
    rows = [
        {
            **DEFAULT_ATTRIBUTES,
            "cadence": "month",
            "loaded_on": day(loaded_on),
            "advertiser": advertiser,
            "rates": rate,
        }
        | {"period_label": f"rate{period:02d}final"}
        | (
            {"vintage": 202101, "lifetime": lifetime}
            if advertiser
            else {"vintage": 202012, "lifetime": 0}
        )
        for loaded_on, advertiser, rates in loads
        for period, (rate, lifetime) in enumerate(
            zip(rates, accumulate(rates)), start=1
        )
    ]
    return [{**row, "line_id": line_id} for line_id, row in enumerate(rows)]


# The rate for x is corrected within the second load and reverts in the third. Curve y is missing from the second load.
CURVE_LOAD_TABLES = {
    "curve_loads": make_curve_load_rows(
        [
            *[("01-06", "x", [1, 0.5]), ("01-06", "y", [1, 0.25])],
            *[("01-13", "x", [1, 0.9]), ("01-13", "x", [1, 0.75])],
            *[
                ("01-20", "x", [1, 0.5]),
                ("01-20", "y", [1, 0.25]),
                ("01-20", "", [1] * 12),
            ],
            ("01-27", "x", [1, 0.5]),
        ]
    ),
    "monthly_subscribers": [
        subscriber(MONTHLY, "before any load", "2021-01-05", [2, 2]),
        subscriber(MONTHLY, "on the second", "2021-01-13", [6, 1]),
        subscriber(MONTHLY, "while y was absent", "2021-01-15", [4], advertiser="y"),
    ],
}


def test_curve_load_check(report):
    columns = "loaded_on line_count superseded_lines curves blank_curves short_curves unbalanced_curves clean"
    assert report("curve_load_check", CURVE_LOAD_TABLES, columns)[1:3] == [
        (day("01-13"), 4, 2, 1, 0, 1, 0, False),
        (day("01-20"), 16, 0, 3, 1, 2, 1, False),
    ]


def test_curve_revisions(report):
    columns = "advertiser loaded_on previous_on change_kind old_lifetime new_lifetime largest_shift"
    assert report("curve_revisions", CURVE_LOAD_TABLES, columns, "advertiser > ''") == [
        ("x", day("01-13"), day("01-06"), "changed", 1.5, 1.75, 0.25),
        ("x", day("01-20"), day("01-13"), "changed", 1.75, 1.5, 0.25),
        ("x", day("01-27"), day("01-20"), "same", 1.5, 1.5, 0),
        ("y", day("01-13"), day("01-06"), "removed", 1.25, None, None),
        ("y", day("01-20"), day("01-13"), "added", None, 1.25, None),
        ("y", day("01-27"), day("01-20"), "removed", 1.25, None, None),
    ]


def test_curve_validity_intervals(report):
    columns = "advertiser valid_from valid_to loads rates"
    condition = "advertiser > '' AND period_label = 'rate02final'"
    assert report(
        "curve_validity_intervals", CURVE_LOAD_TABLES, columns, condition
    ) == [
        ("x", day("01-06"), day("01-13"), 1, 0.5),
        ("x", day("01-13"), day("01-20"), 1, 0.75),
        ("x", day("01-20"), None, 2, 0.5),
        ("y", day("01-06"), day("01-13"), 1, 0.25),
        ("y", day("01-20"), day("01-27"), 1, 0.25),
    ]


def test_latest_carrier_curve(report):
    assert report(
        "latest_carrier_curve",
        CURVE_LOAD_TABLES,
        "period vintage advertiser loaded_on rates",
    ) == [
        (1, 202101, "x", day("01-27"), 1),
        (2, 202101, "x", day("01-27"), 0.5),
    ]


def test_published_curve_accuracy(report):
    columns = (
        "advertiser period published_on published_rate observed actual_rate abs_error"
    )
    assert report("published_curve_accuracy", CURVE_LOAD_TABLES, columns) == [
        ("x", 2, day("01-06"), 0.5, 2, 3 / 8, 1 / 8)
    ]


def test_value_at_join_day(report):
    assert report(
        "value_at_join_day",
        CURVE_LOAD_TABLES,
        "tracking_id loaded_on lifetime expected_value",
    ) == [
        ("before any load", None, None, None),
        ("on the second", day("01-13"), 1.75, 10.5),
        ("while y was absent", day("01-06"), 1.25, 5),
    ]


def test_collection_outages(report):
    # Per operator, 40 subscribers sign up on a Sunday and 20 renew. The next period expects 10 renewals; one operator
    # collects 4 and the other 5.
    rows = [
        weekly(
            "id",
            "2021-01-03",
            [2, 3 * (i < 20), 3 * (i < payer_count)],
            network_operator=operator,
        )
        for operator, payer_count in (("down", 4), ("halved", 5))
        for i in range(40)
    ]
    columns = "network_operator week_start renewals paid expected outage lost_revenue"
    assert report("collection_outages", {"weekly_subscribers": rows}, columns) == [
        ("down", day("01-04"), 40, 20, None, False, 0),
        ("down", day("01-11"), 20, 4, 10, True, 18),
        ("halved", day("01-04"), 40, 20, None, False, 0),
        ("halved", day("01-11"), 20, 5, 10, False, 0),
    ]


def test_train_without_outages(report):
    # All subscribers renew at half the first payment, except during a collection outage in the week of 25 January.
    cohorts = {
        "01-04": [2, 1, 1, 0, 1],
        "01-11": [2, 1, 0, 1],
        "01-18": [2, 0, 1],
        "02-15": [2, 1],
        "03-01": [2],
    }
    rows = [
        weekly("id", f"2021-{signup_day}", payments)
        for signup_day, payments in cohorts.items()
        for _ in range(20)
    ]

    def get_country_rates(report_name):
        points = report(report_name, {"weekly_subscribers": rows}, "depth period rate")
        return [rate for depth, period, rate in points if depth == 1 and period <= 4]

    assert get_country_rates("train_without_outages") == [0.5, 0.5, 0.5]
    assert all(rate < 0.5 for rate in get_country_rates("train_direct_model"))


def test_ledger_billing_audit(report):
    ledger = {
        "ledger_subscriptions": [
            make_subscription("monthly", "2020-11-30 12:00", periodicity="month"),
            make_subscription(
                "cancelled as a week began",
                "2021-01-01 08:00",
                cancelled_at="2021-01-15 08:00",
            ),
            make_subscription(
                "no plan", "2021-01-01", periodicity=None, price_point=None
            ),
        ],
        "ledger_charges": [
            make_charge(1, "monthly", "2020-11-30 11:59", 7.0),
            *[make_charge(2, "monthly", "2020-11-30 12:00", 1.0)] * 2,
            *(
                make_charge(3, "monthly", "2021-01-30 12:00", 1.0),
                make_charge(4, "monthly", "2021-02-28 11:59", 1.0),
            ),
            *(
                make_charge(5, "monthly", "2021-02-28 12:00", None),
                make_charge(6, "monthly", "2021-03-17", 9.0),
            ),
            make_charge(7, "no plan", "2021-01-02", 2.0),
        ],
    }
    assert report("ledger_billing_audit", ledger, "") == [
        ("cancelled as a week began", 2, 2, 0, 0, 2, 0, 0),
        ("monthly", 4, 1, 1, 1, 4, 3, 7),
        ("no plan", 0, 0, 0, 0, None, 0, 2),
    ]


def test_daily_segment_value(report):
    # Daily charges: "a" pays 2, 0, 2, 1; "late" has two failed charges, then pays 4 and 3. Day 2 has rate 3/6 and
    # weight 2220; the prior has the same weight with rate 0. Days 3 and 4 have rates 1 and 1/2, and day 9 uses only
    # the prior rate of 1/4.
    payments = [("a", 13, 2), ("a", 14, 0), ("a", 15, 2), ("a", 16, 1)]
    payments += [("late", 13, 0), ("late", 14, 0), ("late", 15, 4), ("late", 16, 3)]
    ledger = {
        "ledger_subscriptions": [
            make_subscription("a", "2021-03-13", periodicity="DAY"),
            make_subscription("late", "2021-03-13", periodicity="day"),
            make_subscription("never paid", "2021-03-13", periodicity="DAY"),
        ],
        "ledger_charges": [
            make_charge(i, tracking_id, f"2021-03-{charge_day}", amount)
            for i, (tracking_id, charge_day, amount) in enumerate(payments)
        ],
        "daily_priors": [
            {"region": "R1", "period": period, "rate": rate, "weight": weight}
            for period, rate, weight in [(2, None, 2220), (8, 1.0, None), (9, 1 / 4, 5)]
        ],
    }
    assert report(
        "daily_segment_value", ledger, "vintage periodicity amount volume"
    ) == [
        (20210313, "DAY", 2 * 3, 1),
        (20210313, "day", 4 * 3, 1),
    ]
