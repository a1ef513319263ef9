"""Player strength: joining first games to the player's past win rate, and
the games-weighted regression of mulligan rate on it.

Joins are on ``(draft_id, match_number)``. One key may carry a large share
of all rows (a broken client writes one placeholder draft id for many
games), so the aggregate paths never join row by row: both sides are first
reduced to counts per key and feature combination by a partial (map-side)
aggregation, which collapses a hot key to a handful of rows before any
shuffle, and the join multiplies the counts. Only ``attach_skill``, whose
output is one row per matched pair, joins rows; its hot keys are split off
by ``operators.joins.skew_safe_join``.

The regression runs on the small cell table (one row per bucket, seat and
land count), with weighted moments computed around the group means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylab.functions.flags import seat_label
from replaylab.operators.joins import skew_safe_join

JOIN_KEYS = ["draft_id", "match_number"]
ATTACH_COLUMNS = ["source_file", "draft_id", "match_number", "on_play", "num_mulligans", "won",
                  "user_game_win_rate_bucket"]
GROUP = ["on_play", "lands"]
FIT_LANDS = (2, 5)
MIN_POINTS = 3
STRONG_SKILL = 0.7
WINDOW = (0.40, 0.75)
LINE_POINTS = 100


def first_game_facts(games: DataFrame) -> DataFrame:
    """Game-1 rows of the game facts, repeats kept."""
    return games.where(F.col("game_number") == 1).select(*JOIN_KEYS, "user_game_win_rate_bucket")


def attach_skill(features: DataFrame, games: DataFrame) -> DataFrame:
    """Inner join of first-game replay rows to game-1 facts; repeats on either side multiply."""
    joined = skew_safe_join(features.select(*ATTACH_COLUMNS[:-1]), first_game_facts(games), JOIN_KEYS)
    return joined.select(*ATTACH_COLUMNS)


def skill_join_audit(features: DataFrame, games: DataFrame) -> DataFrame:
    """Join cardinality of ``attach_skill`` from per-key counts: one row."""
    left = features.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("n_left"))
    right = first_game_facts(games).groupBy(*JOIN_KEYS).agg(
        F.count(F.lit(1)).alias("n_right"),
        F.count_if(F.col("user_game_win_rate_bucket").isNull()).alias("n_null"),
    )
    j = left.join(right, JOIN_KEYS, "left")
    return j.agg(
        F.coalesce(F.sum("n_left"), F.lit(0)).cast("bigint").alias("replay_rows"),
        F.coalesce(F.sum(F.when(F.col("n_right").isNull(), F.col("n_left"))), F.lit(0)).cast("bigint")
        .alias("unmatched_rows"),
        F.coalesce(F.sum(F.when(F.col("n_right") >= 2, F.col("n_left"))), F.lit(0)).cast("bigint")
        .alias("multi_matched_rows"),
        F.coalesce(F.sum(F.col("n_left") * F.col("n_right")), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum(F.col("n_left") * F.col("n_null")), F.lit(0)).cast("bigint").alias("null_bucket_rows"),
    )


def skill_counts(features: DataFrame, games: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Games and mulligans per bucket and ``keys`` over joined rows with a known bucket.

    Both sides are reduced to counts per join key first; a games row matched
    ``m`` times multiplies the replay counts by ``m``.
    """
    left = features.groupBy(*JOIN_KEYS, *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("num_mulligans") > 0).alias("m"),
    )
    right = first_game_facts(games).where(F.col("user_game_win_rate_bucket").isNotNull()).groupBy(
        *JOIN_KEYS, F.col("user_game_win_rate_bucket").alias("bucket")).agg(F.count(F.lit(1)).alias("mult"))
    joined = left.join(right, JOIN_KEYS, "inner")
    return joined.groupBy("bucket", *keys).agg(
        F.sum(F.col("n") * F.col("mult")).cast("bigint").alias("games"),
        F.sum(F.col("m") * F.col("mult")).cast("bigint").alias("mulligans"),
    ).withColumn("mulligan_rate", F.col("mulligans") / F.col("games"))


def mulligan_stats_by_skill(features: DataFrame, games: DataFrame) -> DataFrame:
    """Per bucket, seat and first-hand land count: games, mulligans, mulligan rate."""
    return skill_counts(features, games, GROUP).select(
        "bucket", "on_play", "lands", "games", "mulligans", "mulligan_rate")


def mulligan_rate_by_skill_seat(features: DataFrame, games: DataFrame) -> DataFrame:
    """Per bucket and seat: games and mulligan rate over all land counts."""
    return skill_counts(features, games, ["on_play"]).select("bucket", "on_play", "games", "mulligan_rate")


def keep_advantage_at_equal_skill(features: DataFrame, games: DataFrame) -> DataFrame:
    """Per seat and land count, what keeping wins over mulliganing among equally strong players.

    Win rates are taken within each bucket that has both kept and mulliganed
    games, then averaged with the bucket's games as weights, so both sides
    stand for the same players. Rates are scaled by all joined rows.
    """
    kept, gone = F.col("num_mulligans") == 0, F.col("num_mulligans") > 0
    parts = {"n": F.lit(1), "w": F.col("won"), "kept_n": F.when(kept, 1), "kept_w": F.when(kept, F.col("won")),
             "gone_n": F.when(gone, 1), "gone_w": F.when(gone, F.col("won"))}
    left = features.groupBy(*JOIN_KEYS, *GROUP).agg(
        *[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in parts.items()])
    right = first_game_facts(games).groupBy(*JOIN_KEYS, F.col("user_game_win_rate_bucket").alias("bucket")).agg(
        F.count(F.lit(1)).alias("mult"))
    cells = left.join(right, JOIN_KEYS).groupBy("bucket", *GROUP).agg(
        *[F.sum(F.col(name) * F.col("mult")).alias(name) for name in parts])
    # The cells are few: one per bucket, seat and land count.
    everything = Window.partitionBy()
    scaled = cells.withColumn("k", F.try_divide(F.lit(0.5) * F.sum("n").over(everything), F.sum("w").over(everything)))
    both = (F.col("kept_n") > 0) & (F.col("gone_n") > 0)

    def level(wins: str, count: str) -> Column:
        rate = F.try_divide(F.col(wins).cast("double"), F.col(count)) * F.col("k")
        return F.try_divide(F.sum(F.when(both, F.col("n") * rate)), F.sum(F.when(both, F.col("n"))))

    return scaled.where(F.col("bucket").isNotNull()).groupBy(*GROUP).agg(
        F.sum("n").alias("games"), F.coalesce(F.sum(F.when(both, F.col("n"))), F.lit(0)).alias("compared_games"),
        level("kept_w", "kept_n").alias("winrate_if_keep"), level("gone_w", "gone_n").alias("winrate_if_mulligan"),
    ).withColumn("keep_advantage", F.col("winrate_if_keep") - F.col("winrate_if_mulligan"))


def observed_land_counts(cells: DataFrame, lands: tuple[int, int] = FIT_LANDS) -> DataFrame:
    """Distinct land counts within ``lands`` among the skill cells."""
    return cells.where(F.col("lands").between(*lands)).select("lands").distinct()


def skill_regression(cells: DataFrame, lands: tuple[int, int] = FIT_LANDS,
                     min_points: int = MIN_POINTS) -> DataFrame:
    """Weighted least squares of mulligan rate on bucket per seat and land count.

    x = bucket, y = mulligan_rate, w = games. Groups with fewer than
    ``min_points`` cells are left out. Moments are taken around the weighted
    means (two passes over the small cell table) for accuracy. r_squared is 1
    when every y of the group is equal. Also returns ``avg_mull_rate``, the
    weighted mean of y.
    """
    pts = cells.where(F.col("lands").between(*lands)).select(
        *GROUP, F.col("bucket").alias("x"), F.col("mulligan_rate").alias("y"),
        F.col("games").cast("double").alias("w"))
    g = Window.partitionBy(*GROUP)
    centred = pts.withColumns({
        "_xm": F.sum(F.col("w") * F.col("x")).over(g) / F.sum("w").over(g),
        "_ym": F.sum(F.col("w") * F.col("y")).over(g) / F.sum("w").over(g),
    })
    dx = F.col("x") - F.col("_xm")
    dy = F.col("y") - F.col("_ym")
    moments = centred.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.first("_xm").alias("x_mean"),
        F.first("_ym").alias("avg_mull_rate"),
        F.sum(F.col("w") * dx * dx).alias("sxx"),
        F.sum(F.col("w") * dx * dy).alias("sxy"),
        F.sum(F.col("w") * dy * dy).alias("syy"),
        (F.min("y") == F.max("y")).alias("flat"),
    ).where(F.col("n_points") >= min_points)
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return moments.select(
        *GROUP, F.col("n_points").cast("bigint").alias("n_points"),
        slope.alias("slope"),
        (F.col("avg_mull_rate") - slope * F.col("x_mean")).alias("intercept"),
        F.when(F.col("flat"), F.lit(1.0))
        .otherwise(F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))).alias("r_squared"),
        "avg_mull_rate",
    )


def ideal_vs_actual(fit: DataFrame, at: float = STRONG_SKILL) -> DataFrame:
    """Weighted average mulligan rate against the fitted rate at skill ``at`` (not clamped)."""
    predicted = F.col("intercept") + F.col("slope") * F.lit(at)
    return fit.select(
        "on_play", seat_label("on_play").alias("play_draw"), "lands", "avg_mull_rate",
        predicted.alias("predicted_70"),
        (predicted - F.col("avg_mull_rate")).alias("diff_from_avg"),
    )


def skill_slopes(fit: DataFrame) -> DataFrame:
    """Slope and slope relative to the group's average mulligan rate (null when that is 0)."""
    return fit.select("on_play", "lands", "slope",
                      F.try_divide(F.col("slope"), F.col("avg_mull_rate")).alias("relative_slope"))


def regression_summary(fit: DataFrame) -> DataFrame:
    """Per seat: unweighted means of the fitted slopes and r-squared."""
    return fit.groupBy("on_play").agg(F.avg("slope").alias("mean_slope"),
                                      F.avg("r_squared").alias("mean_r_squared"))


def regression_points(cells: DataFrame, fit: DataFrame, window: tuple[float, float] = WINDOW) -> DataFrame:
    """Cells of fitted groups strictly inside the display window, with a marker size."""
    lo, hi = window
    shown = cells.join(fit.select(*GROUP), GROUP, "left_semi").where(
        (F.col("bucket") > lo) & (F.col("bucket") < hi))
    g = Window.partitionBy(*GROUP)
    gmin = F.min("games").over(g)
    gmax = F.max("games").over(g)
    size = F.lit(20.0) + F.lit(180.0) * (F.col("games") - gmin) / (gmax - gmin + F.lit(1e-8))
    return shown.select(*GROUP, "bucket", "games", "mulligan_rate", size.alias("size"))


def regression_lines(points: DataFrame, fit: DataFrame, n: int = LINE_POINTS) -> DataFrame:
    """``n`` evenly spaced fitted values per group from its lowest to highest shown bucket."""
    ranges = points.groupBy(*GROUP).agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    i = F.col("i")
    x = F.col("lo") + i.cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(n - 1))
    return ranges.join(fit, GROUP).select(
        *GROUP, "lo", "hi", "slope", "intercept", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"),
    ).select(*GROUP, i.cast("int").alias("i"), x.alias("x"),
             (F.col("intercept") + F.col("slope") * x).alias("y"))
