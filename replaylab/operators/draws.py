"""Win-rate reports of the draws study: lands seen, flood share, third land.

All four reports roll up one small *cells* table: games and wins per turn,
seat, lands seen, flood bin and the third-land keys of the two-land cohort.
It is built by one hash aggregation over the per-game, per-turn rows (partial
on the map side, so a hot seat or turn never piles rows into one task) and
has at most a few thousand rows whatever the data volume.

The global rescale factor ``k = 0.5 / mean(won)`` comes from the same cells:
every first game has exactly one row per built turn, so the cells of any one
turn hold all games, in the cohort or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaylab.functions.bins import FLOOD_BINS, bin_lower, bin_upper
from replaylab.operators.features import with_flood, with_seen_by_turn
from replaylab.operators.lookups import CardSets

LANDS_SEEN_TURNS = (3, 4, 5)
FLOOD_TURNS = (4, 6, 8)
# Turns the whole draws study needs.
STUDY_TURNS = tuple(sorted(set(LANDS_SEEN_TURNS) | set(FLOOD_TURNS)))

CELL_KEYS = ["turn", "on_play", "lands_seen", "flood_bin", "in_cohort", "turn_hit_land", "on_curve"]


def draw_cells(games: DataFrame, sets: CardSets, turns: Sequence[int] = STUDY_TURNS) -> DataFrame:
    """Games and wins per turn, seat, lands seen, flood bin and third-land keys.

    ``games`` is ``features.third_land_features``: every first game with
    ``two_land_keep``, ``turn_hit_land`` and ``on_curve``. The third-land keys
    are null outside the cohort.
    """
    in_cohort = F.col("two_land_keep")
    rows = with_seen_by_turn(games, sets, turns).select(
        "on_play", "won",
        in_cohort.alias("in_cohort"),
        F.when(in_cohort, F.col("turn_hit_land")).alias("turn_hit_land"),
        F.when(in_cohort, F.col("on_curve")).alias("on_curve"),
        F.inline("seen"),
    )
    return with_flood(rows).groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").cast("bigint").alias("wins"),
    )


def _scaled(cells: DataFrame, base_turn: int, keys: Sequence[str], where: str) -> DataFrame:
    """Games and scaled win rate per key of the cells matching ``where``.

    ``k`` is taken over all games: the cells of ``base_turn`` hold one row per
    game. It is a window total over the cells, which are pre-aggregated and
    bounded (a few thousand rows whatever the data volume), so the single
    window partition is small, and the report needs one pass over one copy of
    the cells plan instead of a self-join. ``where`` is applied inside the
    sums rather than as a filter: a filter on the generated ``turn`` column
    sends the optimizer's constraint inference through the wide per-game
    projection, which costs minutes of planning.
    """
    everything = Window.partitionBy()
    base = F.col("turn") == base_turn
    mean_wr = F.try_divide(
        F.sum(F.when(base, F.col("wins"))).over(everything).cast("double"),
        F.sum(F.when(base, F.col("games"))).over(everything).cast("double"),
    )
    keep = F.expr(where)
    games = F.sum(F.when(keep, F.col("games")))
    wins = F.sum(F.when(keep, F.col("wins")))
    rolled = cells.withColumn("_k", F.try_divide(F.lit(0.5), mean_wr)).groupBy(*keys).agg(
        games.cast("bigint").alias("games"),
        (F.try_divide(wins.cast("double"), games.cast("double")) * F.first("_k")).alias("winrate"),
    )
    # Every cell holds at least one game, so a group has null games exactly
    # when none of its cells matches ``where``.
    return rolled.where(F.col("games").isNotNull())


def win_rate_by_lands_seen(cells: DataFrame, turns: Sequence[int] = LANDS_SEEN_TURNS) -> DataFrame:
    """Every first game: scaled win rate by turn, seat and lands seen so far."""
    turn_list = ", ".join(str(t) for t in turns)
    return _scaled(cells, min(turns), ["turn", "on_play", "lands_seen"], f"turn IN ({turn_list})")


def win_rate_by_flood(cells: DataFrame, turns: Sequence[int] = FLOOD_TURNS, bins: int = FLOOD_BINS) -> DataFrame:
    """Every first game: scaled win rate by turn, seat and flood bin, on a full grid.

    Each observed (turn, seat) gets all ``bins`` bins; an empty bin has 0
    games and a null win rate. The grid is filled per (turn, seat) from that
    group's observed bins (at most ``bins`` entries), so no second pass over
    the cells is needed.
    """
    turn_list = ", ".join(str(t) for t in turns)
    rates = _scaled(cells, min(turns), ["turn", "on_play", "flood_bin"], f"turn IN ({turn_list})")
    observed = rates.groupBy("turn", "on_play").agg(
        F.map_from_entries(F.collect_list(F.struct("flood_bin", F.struct("games", "winrate")))).alias("_bins"))
    grid = observed.select(
        "turn", "on_play", "_bins", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("flood_bin"))
    cell = F.element_at(F.col("_bins"), F.col("flood_bin"))
    return grid.select(
        F.col("turn").cast("int").alias("turn"),
        F.col("on_play").cast("int").alias("on_play"),
        F.col("flood_bin").cast("int").alias("flood_bin"),
        bin_lower(F.col("flood_bin"), bins).alias("bin_lo"),
        bin_upper(F.col("flood_bin"), bins).alias("bin_hi"),
        F.coalesce(cell["games"], F.lit(0)).cast("bigint").alias("games"),
        cell["winrate"].alias("winrate"),
    )


def win_rate_by_third_land_turn(cells: DataFrame, base_turn: int) -> DataFrame:
    """Two-land keeps: scaled win rate by seat and the turn the third land arrived."""
    return _scaled(cells, base_turn, ["on_play", "turn_hit_land"], f"in_cohort AND turn = {base_turn}")


def win_rate_by_on_curve(cells: DataFrame, base_turn: int) -> DataFrame:
    """Two-land keeps: scaled win rate by seat and whether three lands were down on turn 3."""
    return _scaled(cells, base_turn, ["on_play", "on_curve"], f"in_cohort AND turn = {base_turn}")


def flood_spread(rows: DataFrame) -> DataFrame:
    """Per turn and seat, first games and the population standard deviation of their flood share.

    ``rows`` are ``features.cards_seen_by_turn`` rows of the wanted turns.
    """
    return rows.groupBy(F.col("turn").cast("int").alias("turn"), "on_play").agg(
        F.count(F.lit(1)).alias("games"), F.stddev_pop("flood").alias("flood_stddev"))


def flood_summary(rows: DataFrame, base_turn: int) -> DataFrame:
    """Per turn and seat: games, mean flood share, and the flooded and land-light games.

    ``rows`` are ``features.cards_seen_by_turn`` rows of the wanted turns,
    every first game once per turn. A game is *flooded* when more than half
    of the cards seen are lands and *land-light* when fewer than a quarter
    are; both tests are exact integer comparisons. Win rates are scaled by
    the global ``k`` (all games of ``base_turn``), a window total over the
    few grouped rows. One partial-then-final aggregation; no join.
    """
    total = F.col("lands_seen") + F.col("spells_seen")
    flooded = F.lit(2) * F.col("lands_seen") > total
    light = F.lit(4) * F.col("lands_seen") < total
    cells = rows.groupBy("turn", "on_play").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("won").cast("bigint").alias("wins"),
        F.avg("flood").alias("mean_flood"),
        F.count_if(flooded).alias("flooded_games"),
        F.sum(F.when(flooded, F.col("won"))).alias("flooded_wins"),
        F.count_if(light).alias("light_games"),
        F.sum(F.when(light, F.col("won"))).alias("light_wins"),
    )
    everything = Window.partitionBy()
    base = F.col("turn") == base_turn
    mean_wr = F.try_divide(F.sum(F.when(base, F.col("wins"))).over(everything).cast("double"),
                           F.sum(F.when(base, F.col("games"))).over(everything).cast("double"))
    k = F.try_divide(F.lit(0.5), mean_wr)

    def scaled(wins: str, games: str):
        return F.try_divide(F.col(wins).cast("double"), F.col(games).cast("double")) * k

    return cells.select(
        F.col("turn").cast("int").alias("turn"),
        F.col("on_play").cast("int").alias("on_play"),
        F.col("games").cast("bigint").alias("games"),
        "mean_flood",
        scaled("wins", "games").alias("winrate"),
        F.col("flooded_games").cast("bigint").alias("flooded_games"),
        scaled("flooded_wins", "flooded_games").alias("flooded_winrate"),
        F.col("light_games").cast("bigint").alias("light_games"),
        scaled("light_wins", "light_games").alias("light_winrate"),
    )
