"""The decision count table and the keep-or-mulligan reports built on it.

Every report of the keep-or-mulligan study is a roll-up of one small table:
games and wins per (seat, first-hand land count, kept, player mulligan,
opponent mulligan), at most 2 x 8 x 2 x 2 x 2 rows per group of ``by``
keys. It is built by one hash aggregation that Spark splits into a partial
(map-side) and a final step, so a hot seat or land count never concentrates
rows in one task, and integer sums make every result independent of
partitioning and file order. The reports only touch this table.

Scaled win rates use the global factor ``k = 0.5 / mean(won)`` over all input
rows, computed before any cohort filter and never clamped. Without ``by``
keys it is a scalar subquery; with them it is a per-group table joined on
the group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylab.functions.flags import seat_label

COUNT_KEYS = ["on_play", "lands", "kept_7", "player_mulligan", "opp_mulligan"]


def decision_counts(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Games and wins per ``by`` keys, seat, land count and decision flags."""
    return features.groupBy(*by, *COUNT_KEYS).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").cast("bigint").alias("wins"),
    )


def file_decision_counts(features: DataFrame) -> DataFrame:
    """Games and wins per upload, count keys and whether the first hand was promoted.

    One pass over the per-game features feeds both the study's count table
    (``roll_up_files``) and the per-file promotion audit. Its size grows with
    the number of uploads, not of games: at most 2 x 8 x 2 x 2 x 2 x 2 rows
    per upload.
    """
    return features.groupBy("source_file", *COUNT_KEYS, "promoted").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").cast("bigint").alias("wins"),
    )


def roll_up_files(file_counts: DataFrame) -> DataFrame:
    """The decision count table from ``file_decision_counts``."""
    return file_counts.groupBy(*COUNT_KEYS).agg(
        F.sum("games").cast("bigint").alias("games"),
        F.sum("wins").cast("bigint").alias("wins"),
    )


def promotion_audit(file_counts: DataFrame) -> DataFrame:
    """Per upload: first hands the land-finder rule promoted, and their share of its first games."""
    return file_counts.groupBy("source_file").agg(
        F.sum("games").cast("bigint").alias("rows"),
        _sum_if_zero(F.col("promoted"), "games").alias("changed"),
    ).select(
        "source_file", "rows", "changed",
        (F.lit(100.0) * F.col("changed") / F.col("rows")).alias("percent_changed"),
    )


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)))


def _sum_if_zero(cond: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("bigint")


def rescale_factors(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``games``, ``mean_wr`` and ``k = 0.5 / mean_wr`` per ``by`` group (one row without keys)."""
    agg = counts.groupBy(*by).agg(
        F.coalesce(F.sum("games"), F.lit(0)).cast("bigint").alias("games"),
        _rate(F.sum("wins"), F.sum("games")).alias("mean_wr"),
    )
    return agg.withColumn("k", F.try_divide(F.lit(0.5), F.col("mean_wr")))


def with_k(df: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach the rescale factor ``_k`` to a roll-up of ``counts``."""
    factors = rescale_factors(counts, by)
    if not by:
        return df.withColumn("_k", factors.select("k").scalar())
    return df.join(factors.select(*by, F.col("k").alias("_k")), list(by), "left")


def overall_win_rate(counts: DataFrame) -> DataFrame:
    """One row: games, mean win rate and the factor that rescales it to one half."""
    return rescale_factors(counts)


def _scaled_winrate(cond: Column) -> Column:
    return _rate(_sum_if(cond, "wins"), _sum_if(cond, "games")) * F.first("_k")


def scaled_cohort(counts: DataFrame, cohort: Column, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Games and scaled win rate of the rows in ``cohort``, per ``by`` and ``keys``."""
    # The cohort's condition is inside the sums, so that they and the factor come from the same pass.
    return with_k(counts, counts, by).groupBy(*by, *keys).agg(
        _sum_if(cohort, "games").cast("bigint").alias("games"),
        _scaled_winrate(cohort).alias("winrate"),
    ).where("games is not null")


def mulligan_win_rate_by_seat(counts: DataFrame) -> DataFrame:
    """Per seat, games and scaled win rate of games where the player mulliganed."""
    return scaled_cohort(counts, F.col("player_mulligan"), ["on_play"])


def keep_win_rate_by_seat(counts: DataFrame) -> DataFrame:
    """Per seat, games and scaled win rate of kept hands with two to five lands."""
    return scaled_cohort(counts, F.col("kept_7") & F.col("lands").between(2, 5), ["on_play"])


def keep_win_rate_by_lands(counts: DataFrame) -> DataFrame:
    """Per first-hand land count, games and scaled win rate of kept hands."""
    return scaled_cohort(counts, F.col("kept_7"), ["lands"])


def keep_win_rate_by_seat_lands(counts: DataFrame) -> DataFrame:
    """Per seat and land count, games and scaled win rate of kept hands."""
    return scaled_cohort(counts, F.col("kept_7"), ["on_play", "lands"])


def mulligan_rate_by_seat(counts: DataFrame) -> DataFrame:
    """Per seat, games, mulligans and the share of games with a mulligan."""
    return counts.groupBy("on_play").agg(
        F.sum("games").cast("bigint").alias("games"),
        _sum_if_zero(F.col("player_mulligan"), "games").alias("mulligans"),
    ).withColumn("mulligan_rate", _rate(F.col("mulligans"), F.col("games")))


def opponent_mulligan_rate_by_seat(counts: DataFrame) -> DataFrame:
    """Per opponent seat (1 - on_play), games and the opponent's mulligan share."""
    return counts.groupBy((F.lit(1) - F.col("on_play")).cast("int").alias("opp_on_play")).agg(
        F.sum("games").cast("bigint").alias("games"),
        _rate(_sum_if_zero(F.col("opp_mulligan"), "games"), F.sum("games")).alias("opp_mulligan_rate"),
    )


def mulligan_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per seat and land count, games, mulligans and mulligan rate."""
    return counts.groupBy(*by, "on_play", "lands").agg(
        F.sum("games").cast("bigint").alias("games"),
        _sum_if_zero(F.col("player_mulligan"), "games").alias("mulligans"),
    ).select(
        *by, "on_play", seat_label("on_play").alias("play_draw"), "lands", "games", "mulligans",
        _rate(F.col("mulligans"), F.col("games")).alias("mulligan_rate"),
    )


def decision_stats(counts: DataFrame) -> DataFrame:
    """Games and raw win rate per seat, land count and keep-or-mulligan choice."""
    return counts.groupBy("on_play", "lands", "kept_7").agg(
        F.sum("games").cast("bigint").alias("games"),
        _rate(F.sum("wins"), F.sum("games")).alias("winrate"),
    )


def mulligan_matchup(counts: DataFrame) -> DataFrame:
    """Raw win rate by player mulligan, opponent mulligan and seat."""
    return counts.groupBy("player_mulligan", "opp_mulligan", "on_play").agg(
        F.sum("games").cast("bigint").alias("games"),
        _rate(F.sum("wins"), F.sum("games")).alias("winrate"),
    )


def opponent_mulligan_response(counts: DataFrame) -> DataFrame:
    """On the play: the opponent's mulligan share, split by whether the player mulliganed."""
    return counts.where(F.col("on_play") == 1).groupBy("player_mulligan").agg(
        F.sum("games").cast("bigint").alias("games"),
        _rate(_sum_if_zero(F.col("opp_mulligan"), "games"), F.sum("games")).alias("percent_opp_mulligan"),
    )


def player_mulligan_response(counts: DataFrame) -> DataFrame:
    """On the draw: the player's mulligan share, split by whether the opponent mulliganed."""
    return counts.where(F.col("on_play") == 0).groupBy("opp_mulligan").agg(
        F.sum("games").cast("bigint").alias("games"),
        _rate(_sum_if_zero(F.col("player_mulligan"), "games"), F.sum("games")).alias("percent_player_mulligan"),
    )


# The named first-game cohorts and their conditions, in report order.
COHORTS = [
    ("mulliganed", "player_mulligan"),
    ("kept", "kept_7"),
    ("kept_2_to_5", "kept_7 AND lands BETWEEN 2 AND 5"),
    ("kept_2", "kept_7 AND lands = 2"),
    ("on_play", "on_play = 1"),
    ("on_draw", "on_play = 0"),
]


def cohort_sizes(counts: DataFrame) -> DataFrame:
    """Row counts of the named cohorts; all six rows, 0 for an empty one."""
    sizes = counts.agg(*[_sum_if_zero(F.expr(cond), "games").alias(name) for name, cond in COHORTS])
    return sizes.unpivot([], [name for name, _ in COHORTS], "cohort", "games")


def decision_table(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per seat and land count, scaled win rates when keeping and when mulliganing.

    A cell nobody kept (or nobody mulliganed) stays, with a null rate.
    ``keep_advantage`` is keep minus mulligan, null when either is null.
    """
    cells = with_k(counts, counts, by).groupBy(*by, "on_play", "lands").agg(
        F.sum("games").cast("bigint").alias("games"),
        _scaled_winrate(F.col("kept_7")).alias("winrate_if_keep"),
        _scaled_winrate(F.col("player_mulligan")).alias("winrate_if_mulligan"),
        _rate(_sum_if_zero(F.col("player_mulligan"), "games"), F.sum("games")).alias("mulligan_rate"),
    )
    return cells.select(
        *by, "on_play", seat_label("on_play").alias("play_draw"), "lands", "games", "mulligan_rate",
        "winrate_if_keep", "winrate_if_mulligan",
        (F.col("winrate_if_keep") - F.col("winrate_if_mulligan")).alias("keep_advantage"),
    )


def keep_and_mulligan_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inputs of the hand-quality fit per seat and land count.

    Only cells with at least one kept hand appear. ``cutoff`` is the seat's
    scaled win rate after a mulligan, the same for every land count.
    """
    scaled = with_k(counts, counts, by)
    cells = scaled.groupBy(*by, "on_play", "lands").agg(
        _sum_if(F.col("kept_7"), "games").cast("bigint").alias("kept_games"),
        _scaled_winrate(F.col("kept_7")).alias("kept_winrate"),
        F.sum("games").cast("bigint").alias("games"),
        _sum_if_zero(F.col("player_mulligan"), "games").alias("mulligans"),
    ).where(F.col("kept_games") > 0)
    cutoffs = scaled.groupBy(*by, "on_play").agg(_scaled_winrate(F.col("player_mulligan")).alias("cutoff"))
    return cells.join(cutoffs, [*by, "on_play"], "left").select(
        *by, "on_play", "lands", "kept_games", "kept_winrate", "games", "mulligans",
        _rate(F.col("mulligans"), F.col("games")).alias("mulligan_rate"),
        "cutoff",
    )


def seat_totals(counts: DataFrame) -> DataFrame:
    """Per seat: mulligan win rate (cutoff), kept win rate of 2-5 land hands and mulligan rate."""
    scaled = with_k(counts, counts)
    kept_2_5 = F.col("kept_7") & F.col("lands").between(2, 5)
    return scaled.groupBy("on_play").agg(
        _scaled_winrate(F.col("player_mulligan")).alias("cutoff"),
        _scaled_winrate(kept_2_5).alias("kept_winrate"),
        _rate(_sum_if_zero(F.col("player_mulligan"), "games"), F.sum("games")).alias("mulligan_rate"),
    )


def scaled_games(features: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Games and scaled win rate per ``keys`` over every first game.

    ``k`` is the global factor over all rows; it is a window total over the
    grouped cells, which are few (a handful per key value), so the single
    window partition stays small.
    """
    cells = features.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").cast("bigint").alias("wins"),
    )
    everything = Window.partitionBy()
    mean_wr = _rate(F.sum("wins").over(everything), F.sum("games").over(everything))
    return cells.withColumn("winrate", _rate(F.col("wins"), F.col("games")) * F.try_divide(F.lit(0.5), mean_wr)) \
        .drop("wins")


def win_rate_by_mulligan_depth(features: DataFrame, cap: int = 3) -> DataFrame:
    """Per seat and number of mulligans taken (``cap`` standing for ``cap`` or more), games and scaled win rate."""
    depth = F.least(F.col("num_mulligans"), F.lit(cap)).cast("int").alias("mulligans")
    return scaled_games(features, ["on_play", depth]).select("on_play", "mulligans", "games", "winrate")


def win_rate_by_kept_lands(features: DataFrame) -> DataFrame:
    """Per seat and land count of the hand actually kept (never promoted), games and scaled win rate."""
    return scaled_games(features, ["on_play", "kept_lands"]).select("on_play", "kept_lands", "games", "winrate")
