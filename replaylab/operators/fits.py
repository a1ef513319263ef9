"""Latent hand-quality fits.

The model: each hand has a latent quality drawn from a normal distribution,
and players mulligan exactly the hands worth less than the win rate they get
after a mulligan (the cutoff). The observed mulligan share p and the win rate
m of the kept hands then identify the normal's mean and spread (see
``functions.stats.truncated_normal_fit``). The fits are column arithmetic on
the small decision count table; the quantile is projected once as ``_z``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.functions.stats import norm_ppf, truncated_normal_fit
from replaylab.operators.decisions import keep_and_mulligan_stats, seat_totals


def _fit(df: DataFrame, cutoff: str, kept: str, rate: str) -> DataFrame:
    with_z = df.withColumn("_z", norm_ppf(F.col(rate)))
    mean, stddev = truncated_normal_fit(F.col(cutoff), F.col(kept), F.col(rate), F.col("_z"))
    return with_z.withColumns({"mean": mean, "stddev": stddev}).drop("_z")


def hand_quality_fit(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean and spread of hand quality per seat and land count (cells with a kept hand)."""
    stats = keep_and_mulligan_stats(counts, by)
    return _fit(stats, "cutoff", "kept_winrate", "mulligan_rate").select(
        *by, "on_play", "lands", "mean", "stddev"
    )


def hand_quality_wide(fit: DataFrame) -> DataFrame:
    """The fit with one row per land count and draw/play columns side by side.

    Conditional aggregation instead of ``pivot`` keeps it one aggregation with
    fixed output columns; each (seat, lands) cell has at most one fit row.
    """
    def pick(seat: int, value: str):
        return F.max(F.when(F.col("on_play") == seat, F.col(value)))

    return fit.groupBy("lands").agg(
        pick(0, "mean").alias("mean_draw"),
        pick(1, "mean").alias("mean_play"),
        pick(0, "stddev").alias("stddev_draw"),
        pick(1, "stddev").alias("stddev_play"),
    )


def overall_hand_quality(counts: DataFrame) -> DataFrame:
    """The fit per seat over all land counts at once.

    The cutoff is the seat's mulligan win rate, the kept win rate is that of
    kept two-to-five-land hands, and p is the seat's mulligan share.
    """
    totals = seat_totals(counts)
    fitted = _fit(totals, "cutoff", "kept_winrate", "mulligan_rate")
    return fitted.select("on_play", "cutoff", "kept_winrate", "mulligan_rate", "mean", "stddev")
