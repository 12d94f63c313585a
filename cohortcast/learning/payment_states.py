"""A Markov chain model of payments and lapses. The state is the number of consecutive weeks without a payment."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bit_count, col, expr, shiftright

from cohortcast.config import WEEKLY
from cohortcast.functions.curves import pack_array
from cohortcast.functions.keys import all_not_null
from cohortcast.functions.payments import first_null_period

# State 0 is paying. A subscriber has lapsed after this many consecutive missed weeks, and the state is capped there.
LAPSED = 4


def count_state_transitions(weekly_subscribers: DataFrame) -> DataFrame:
    """Count each country's transitions from each state, in total (`moves`) and to the paying state (`returns`).

    `starts_paying` is the share that paid in the first week. Each payment history, up to its first null, is encoded as
    a bitmask with the latest week in the lowest bit. Counting with bitwise operations avoids exploding rows into weeks.
    """
    paid_mask = col("paid")
    encoded = (
        weekly_subscribers.where(all_not_null(["country", WEEKLY.first_payment]))
        .withColumn("payments", pack_array(WEEKLY.payment_columns))
        .withColumn("weeks", first_null_period("payments") - 1)
        .withColumn(
            "paid",
            expr(
                "aggregate(slice(payments, 1, weeks), 0L, (bits, x) -> bits * 2 + int(x > 0))"
            ),
        )
        .withColumn("missed", expr("shiftleft(1L, weeks) - 1 - paid"))
    )
    # streak_masks[k] marks the weeks that end a run of more than k missed weeks.
    streak_masks = [col("missed")]
    for shift in range(1, LAPSED):
        streak_masks.append(streak_masks[-1].bitwiseAND(shiftright("missed", shift)))
    state_masks = [
        paid_mask,
        *(mask - next_mask for mask, next_mask in zip(streak_masks, streak_masks[1:])),
        streak_masks[-1],
    ]
    next_week_masks = [shiftright(mask, 1) for mask in state_masks]
    return encoded.groupBy("country").agg(
        avg((col(WEEKLY.first_payment) > 0).cast("int")).alias("starts_paying"),
        array(*(F.sum(bit_count(mask)) for mask in next_week_masks)).alias("moves"),
        array(
            *(F.sum(bit_count(mask.bitwiseAND(paid_mask))) for mask in next_week_masks)
        ).alias("returns"),
    )


def project_states(weekly_subscribers: DataFrame, weeks: int = 104) -> DataFrame:
    """Project the shares of paying and lapsed subscribers, and cumulative expected payments, per country and week."""

    def project_country(transitions: pd.DataFrame) -> pd.DataFrame:
        counts = transitions.iloc[0]
        transition_matrix = np.eye(LAPSED + 1)
        for state, (total, to_paying) in enumerate(
            zip(counts["moves"], counts["returns"])
        ):
            if total:
                transition_matrix[state] = 0
                transition_matrix[state, 0] = to_paying / total
                transition_matrix[state, min(state + 1, LAPSED)] = (
                    total - to_paying
                ) / total
        state_shares = np.zeros((weeks, LAPSED + 1))
        state_shares[0, :2] = counts["starts_paying"], 1 - counts["starts_paying"]
        for week in range(1, weeks):
            state_shares[week] = state_shares[week - 1] @ transition_matrix
        return pd.DataFrame(
            {
                "country": counts["country"],
                "period": np.arange(1, weeks + 1),
                "paying_share": state_shares[:, 0],
                "lapsed_share": state_shares[:, LAPSED],
                "expected_payments": state_shares[:, 0].cumsum(),
            }
        )

    schema = "country string, period int, paying_share double, lapsed_share double, expected_payments double"
    return (
        count_state_transitions(weekly_subscribers)
        .groupBy("country")
        .applyInPandas(project_country, schema)
    )
