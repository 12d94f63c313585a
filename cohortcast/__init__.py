"""Subscription lifetime value on Spark: retention curves, forecasts and acquisition cost ceilings."""

from cohortcast.config import DAILY, MONTHLY, WEEKLY, Cadence, ModelSpec

__all__ = ["DAILY", "MONTHLY", "WEEKLY", "Cadence", "ModelSpec"]
