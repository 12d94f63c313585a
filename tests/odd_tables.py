"""Small synthetic input tables that are far dirtier and more skewed than production data.

A quarter of the subscriber rows share one id, a third of the charges belong to one subscription, every nullable column
has frequent nulls, and text includes empty strings, quotes, delimiters and line breaks.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

from cohortcast.config import MONTHLY, WEEKLY, Cadence
from tests.support import subscriber, write_tables

LAST_DAY = date(2021, 3, 19)
AMOUNTS = [2.0, 2.0, 2.0, 2.0, 1.0, 4.0, 0.0, 0.0, -2.0, None]
PAYOUTS = [0.5, 0.25, 0.0, None]
ATTRIBUTE_VALUES = {
    "region": ["R1", "R1", "R1", "NA", "no prior", None],
    "country": ["AA", "AA", "AA", "AA", "BB", "", None],
    "network_operator": ["o1", "o1", "o1", "o1", " o2 ", None],
    "pid": [1, 2],
    "advertiser": [
        "x",
        "x",
        "x",
        "x",
        'say "hi"; a,b',
        "two\r\nlines\\",
        "é",
        "",
        None,
    ],
    "advertiser_id": [1, 10_000_000_000],
    "periodicity": ["WEEK", "WEEK", "WEEK", "DAY", "DAY", None],
    "price_point": [2.0, 2.0, 0.0, None],
}


def _random_attributes(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in ATTRIBUTE_VALUES.items()}


def _random_day(rng: random.Random) -> date:
    return LAST_DAY - timedelta(days=rng.randrange(rng.choice([70, 200, 700])))


def _subscribers(rng: random.Random, cadence: Cadence) -> Iterator[dict]:
    for i in range(500):
        tracking_id = (
            "hot" if i % 4 == 0 else rng.choice([f"{i:04d}", f"id{i}", str(i % 40)])
        )
        payments = rng.choices(
            AMOUNTS, k=rng.choice([1, 9, cadence.horizon, cadence.horizon])
        )
        row = subscriber(
            cadence, tracking_id, _random_day(rng), payments, **_random_attributes(rng)
        )
        row[cadence.vintage_column] -= i % 31 == 0
        yield from [row] * rng.choice([1, 1, 1, 1, 1, 3])


def _priors(rng: random.Random, cadence: Cadence) -> Iterator[dict]:
    for region in ("R1", "NA", "no subscribers"):
        rates = {
            name: rng.choice([0.5, 0.3, 0.1, None]) for name in cadence.rate_columns
        }
        weights = {
            name: rng.choice([50.0, 900.0, 0.0, None])
            for name in cadence.weight_columns
        }
        yield {"region": region, **rates, **weights}


def _generate_curve_lines(rng: random.Random) -> Iterator[dict]:
    for cadence, vintages in (
        (WEEKLY, (202053, 202104, 202105)),
        (MONTHLY, (202012, 202101)),
    ):
        for load_date in (
            date(2021, 1, 6),
            date(2021, 2, 10),
            date(2021, 2, 11),
            date(2021, 3, 1),
            date(2021, 3, 10),
        ):
            for _ in range(6):
                segment = {
                    "region": "R1",
                    "country": "AA",
                    "network_operator": "o1",
                    "periodicity": "WEEK",
                }
                curve = {
                    **segment,
                    "vintage": rng.choice(vintages),
                    "advertiser": rng.choice(["x", "x", "é", ""]),
                }
                rate = rng.choice([0.5, 0.5, 0.25])
                drift = rng.choice([0, 0, 0, 0.1])
                for period in range(
                    1, rng.choice([3, cadence.horizon, cadence.horizon]) + 1
                ):
                    point = {
                        "rates": rate if period > 1 else 1.0,
                        "lifetime": 1 + (period - 1) * rate + drift,
                    }
                    label = f"rate{period:02d}final"
                    yield {
                        "loaded_on": load_date,
                        "cadence": cadence.name,
                        "period_label": label,
                        **curve,
                        **point,
                    }


def _generate_subscriptions(rng: random.Random) -> Iterator[dict]:
    for i in range(160):
        joined_at = datetime.fromisoformat(
            f"{_random_day(rng)} {rng.choice(['00:00:00', '02:30:00.75', '23:59:59'])}"
        )
        cancelled_at = rng.choice(
            [None, joined_at + timedelta(days=rng.choice([-2, 0, 6, 7, 20, 90, 400]))]
        )
        row = {
            "tracking_id": f"s{i}",
            "joined_at": joined_at,
            "cancelled_at": cancelled_at,
            **_random_attributes(rng),
        }
        yield {
            **row,
            "periodicity": {3: "MONTH", 7: "month", 11: "day"}.get(
                i % 12, row["periodicity"]
            ),
        }


def _generate_charges(rng: random.Random, subscriptions: list[dict]) -> Iterator[dict]:
    for charge_id in range(1500):
        subscription = (
            subscriptions[0] if charge_id % 3 == 0 else rng.choice(subscriptions)
        )
        days = rng.choice(
            [-1, 0, 0, 1, 2, 3, 7, 35, 42, 77, 363, 364, rng.randrange(500)]
        )
        charged_at = subscription["joined_at"] + timedelta(
            days=days, microseconds=rng.choice([0, 0, 1, 1_500_000])
        )
        row = {
            "charge_id": charge_id,
            "tracking_id": rng.choice(
                [*[subscription["tracking_id"]] * 8, "untracked", None]
            ),
            "network_operator": rng.choice(ATTRIBUTE_VALUES["network_operator"]),
            "charged_at": charged_at,
            "received_at": charged_at
            + timedelta(
                days=rng.choice([-1, 0, 0, 7, 120]), seconds=rng.choice([0, 1])
            ),
            "amount": rng.choice(AMOUNTS),
            "reply": rng.choice(["OK", "two\nlines", None]),
        }
        yield from [row] * rng.choice([1, 1, 1, 2])


def _generate_extract_lines(rng: random.Random) -> Iterator[dict]:
    fields = "tracking_id;region;country;network_operator;pid;advertiser;advertiser_id;periodicity;price_point"
    valid_lines = [
        f"{n % 7};R1;{rng.choice(['AA', 'BB', ''])};o1;1;x;1;WEEK;2;202110;{n % 3}.0"
        for n in range(20)
    ]
    valid_lines.append('007;NA;AA; o2 ;+1;"say ""hi""; a,b";-1;"";;202110;')
    # Deliberately corrupted lines.
    misquoted_lines = [
        valid_lines[0].replace(";x;", field) for field in (';x"y;', ';"x;')
    ]
    malformed_lines = [
        "",
        "a;b",
        valid_lines[0] + ";",
        valid_lines[0][1:],
        valid_lines[0] + " ",
        *misquoted_lines,
    ]
    dated_lines = [
        f"{day};{valid_lines[0]}"
        for day in ("", "2020-02-29", "2021-02-29", "2021-2-3")
    ]
    files = {
        "weekly": [f"{fields};joined_week;week01", *valid_lines],
        "weekly again": [f"{fields};joined_week;week01".upper(), *valid_lines[:5]],
        "monthly": [
            f'month13;{fields};"joined_month";month01;channel',
            *(f"1.5;{line};web" for line in valid_lines),
        ],
        "dated": [f"joined_date;{fields};joined_week;week01", *dated_lines],
        "corrupt": [
            f"{fields};joined_week;week01",
            valid_lines[0],
            *malformed_lines,
            f"{fields};joined_week;week01",
        ],
        "header only": [f"{fields};joined_month;month01"],
        "no payment": [f"{fields};joined_week;week02", *valid_lines[:2]],
        "source error": ["Code: 1. A made-up failure", "more of it"],
    }
    for name, lines in files.items():
        yield from (
            {"file_name": name, "line_no": 3 + 2 * i, "line_text": line}
            for i, line in enumerate(lines)
        )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    subscriptions = list(_generate_subscriptions(rng))
    costs = [
        {
            **_random_attributes(rng),
            "delivered_on": date(2021, rng.choice([1, 2]), 1),
            "payout": rng.choice(PAYOUTS),
        }
        for _ in range(30)
    ]
    signups = [
        {
            **_random_attributes(rng),
            "joined_week": int(_random_day(rng).strftime("%G%V")),
            "joins": rng.choice([5, 1, 0, None]),
        }
        for _ in range(300)
    ]
    tables = {
        "weekly_subscribers": _subscribers(rng, WEEKLY),
        "monthly_subscribers": _subscribers(rng, MONTHLY),
        "weekly_priors": _priors(rng, WEEKLY),
        "monthly_priors": _priors(rng, MONTHLY),
        "payout_costs": costs + costs[:5],
        "signup_counts": signups,
        "curve_loads": (
            {"line_id": i, **line} for i, line in enumerate(_generate_curve_lines(rng))
        ),
        "ledger_subscriptions": subscriptions,
        "ledger_charges": _generate_charges(rng, subscriptions),
        "extract_lines": _generate_extract_lines(rng),
        "daily_priors": (
            {
                "region": "R1",
                "period": period,
                "rate": rng.choice(PAYOUTS),
                "weight": rng.choice([900.0, None]),
            }
            for period in range(2, 200)
        ),
    }

    def shuffle_rows(rows: Iterable[dict]) -> list[dict]:
        rng.shuffle(rows := list(rows))
        return rows

    write_tables(
        output_dir, **{name: shuffle_rows(rows) for name, rows in tables.items()}
    )
