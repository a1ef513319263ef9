"""Per-game features of first games.

Every analysis looks at game 1 of a match only. The features are narrow
per-row expressions over the validated replay table: no shuffle, and the
card lookups are hash-set tests against the bounded id sets of
``operators.lookups``.

Land counting rules:

* a hand's land count counts repeated ids each time; a null hand has 0;
* ``lands`` is the first hand's count, made 3 when it is exactly 2 and the
  hand holds a land finder (``promote``);
* ``kept_lands`` is the count of hand ``min(num_mulligans, 6) + 1`` and is
  never promoted; the kept hand counts as seven cards even after mulligans;
* a drawn id that is not a land (unknown ids included) is a spell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.columns import BOARD_TURNS, DRAW_COLUMNS, HAND_COLUMNS
from replaylab.functions.bins import flood_bin
from replaylab.functions.cards import contains_any, count_members, token_count
from replaylab.operators.lookups import CardSets

GAME_FEATURE_COLUMNS = [
    "source_file", "draft_id", "match_number", "on_play", "num_mulligans", "opp_num_mulligans",
    "won", "hand1_lands_raw", "has_finder", "lands", "promoted", "kept_lands", "kept_7",
    "player_mulligan", "opp_mulligan",
]


def first_games(accepted: DataFrame) -> DataFrame:
    """Game 1 of each match; the filter reaches the Parquet scan of a stored table."""
    return accepted.where(F.col("game_number") == 1)


def kept_hand(num_mulligans: Column) -> Column:
    """The kept hand's card array: hand ``min(max(n, 0), 6) + 1``."""
    idx = F.greatest(F.lit(0), F.least(num_mulligans, F.lit(6)))
    expr = F.when(idx == 0, F.col(HAND_COLUMNS[0]))
    for i, name in enumerate(HAND_COLUMNS[1:], start=1):
        expr = expr.when(idx == i, F.col(name))
    return expr


def promoted_lands(raw: Column, has_finder: Column) -> Column:
    return F.when((raw == 2) & has_finder, F.lit(3)).otherwise(raw)


def with_decision_flags(games: DataFrame) -> DataFrame:
    """Add whether the first hand was kept, and whether the player and the opponent mulliganed."""
    return games.withColumns({
        "kept_7": F.col("num_mulligans") == 0,
        "player_mulligan": F.col("num_mulligans") > 0,
        "opp_mulligan": F.col("opp_num_mulligans") > 0,
    })


def with_hand_features(games: DataFrame, sets: CardSets, promote: bool = True) -> DataFrame:
    """Add first-hand land counts, promotion, kept-hand lands and decision flags."""
    raw = count_members(HAND_COLUMNS[0], sets.land_ids).cast("int")
    finder = contains_any(HAND_COLUMNS[0], sets.finder_ids)
    out = games.withColumns({
        "hand1_lands_raw": raw,
        "has_finder": finder,
    })
    lands = promoted_lands(F.col("hand1_lands_raw"), F.col("has_finder")) if promote else F.col("hand1_lands_raw")
    return with_decision_flags(out).withColumns({
        "lands": lands.cast("int"),
        "kept_lands": count_members(kept_hand(F.col("num_mulligans")), sets.land_ids).cast("int"),
    }).withColumn("promoted", F.col("lands") != F.col("hand1_lands_raw"))


def game_features(accepted: DataFrame, sets: CardSets, keep: Sequence[str] = ()) -> DataFrame:
    """One row per first game with land counts, promotion and keep/mulligan flags."""
    return with_hand_features(first_games(accepted), sets).select(*GAME_FEATURE_COLUMNS, *keep)


def hand_land_counts(accepted: DataFrame, sets: CardSets) -> DataFrame:
    """Per first game, the land count of each of the seven candidate hands (no promotion)."""
    counts = [count_members(h, sets.land_ids).cast("int") for h in HAND_COLUMNS]
    return first_games(accepted).select(
        "source_file", "draft_id", "match_number", "num_mulligans",
        F.array(*counts).alias("hand_lands"),
    )


CARDS_SEEN_COLUMNS = [
    "source_file", "draft_id", "match_number", "on_play", "won", "turn",
    "lands_seen", "spells_seen", "flood", "flood_bin",
]


def with_seen_by_turn(games: DataFrame, sets: CardSets, turns: Sequence[int] = tuple(range(1, 9)),
                      name: str = "seen") -> DataFrame:
    """Add ``name``: an array of ``(turn, lands_seen, spells_seen)`` structs for ``turns``.

    Running totals start from the kept hand (``kept_lands`` lands and
    ``7 - kept_lands`` spells) and add each turn's draws; a null draw list
    adds nothing, so a finished game carries its totals to turn 8. The kept
    hand and each turn's draws are classified once, into plain integer
    columns, and each turn's totals are sums of those columns. No window and
    no shuffle.

    The array holds only cheap arithmetic on purpose: a generator such as
    ``inline`` reads its input array once per element and field, so an
    array built from the card lookups themselves would repeat them many
    times per row.
    """
    last = max(turns)
    kept = "_kept"
    lands = [f"_lands{t}" for t in range(1, last + 1)]
    cards = [f"_cards{t}" for t in range(1, last + 1)]
    counted = games.withColumns({
        kept: count_members(kept_hand(F.col("num_mulligans")), sets.land_ids),
        **{lands[t]: count_members(DRAW_COLUMNS[t], sets.land_ids) for t in range(last)},
        **{cards[t]: token_count(DRAW_COLUMNS[t]) for t in range(last)},
    })

    def totals(t: int) -> Column:
        drawn_lands = sum((F.col(c) for c in lands[:t]), F.lit(0))
        drawn_cards = sum((F.col(c) for c in cards[:t]), F.lit(0))
        return F.struct(
            F.lit(t).alias("turn"),
            (F.col(kept) + drawn_lands).cast("int").alias("lands_seen"),
            (F.lit(7) - F.col(kept) + drawn_cards - drawn_lands).cast("int").alias("spells_seen"),
        )

    seen = F.array(*[totals(t) for t in turns])
    return counted.withColumn(name, seen).drop(kept, *lands, *cards)


def with_flood(rows: DataFrame) -> DataFrame:
    """Add ``flood`` (share of lands among cards seen) and its bin."""
    total = F.col("lands_seen") + F.col("spells_seen")
    return rows.withColumns({
        "flood": F.col("lands_seen") / total,
        "flood_bin": flood_bin(F.col("lands_seen"), total),
    })


def cards_seen_by_turn(accepted: DataFrame, sets: CardSets, turns: Sequence[int] = tuple(range(1, 9)),
                       keep: Sequence[str] = ()) -> DataFrame:
    """Per first game and turn, running lands and spells seen, flood share and flood bin.

    The rows for the requested turns are generated with ``inline`` from one
    projected array, so the plan stays a single narrow stage.
    """
    games = with_seen_by_turn(first_games(accepted), sets, turns)
    rows = games.select("source_file", "draft_id", "match_number", "on_play", "won", *keep, F.inline("seen"))
    return with_flood(rows).select(
        "source_file", "draft_id", "match_number", "on_play", "won",
        F.col("turn").cast("int").alias("turn"), "lands_seen", "spells_seen", "flood", "flood_bin", *keep,
    )


THIRD_LAND_COLUMNS = [
    "source_file", "draft_id", "match_number", "on_play", "won",
    "lands_t3", "lands_t4", "lands_t5", "turn_hit_land", "on_curve",
]


def with_board_features(games: DataFrame) -> DataFrame:
    """Add board sizes at turns 3-5, the third-land turn and the on-curve flag.

    Board sizes are token counts of the end-of-turn lands-in-play lists, with
    no catalogue lookup; a null or empty list is 0. ``turn_hit_land`` is the
    first of turns 3, 4, 5 with at least three lands, else 6.
    """
    boards = {f"lands_t{t}": token_count(f"user_turn_{t}_eot_user_lands_in_play").cast("int")
              for t in BOARD_TURNS}
    hit = F.when(F.col("lands_t3") >= 3, F.lit(3)).when(F.col("lands_t4") >= 3, F.lit(4)) \
        .when(F.col("lands_t5") >= 3, F.lit(5)).otherwise(F.lit(6))
    return games.withColumns(boards).withColumns({
        "turn_hit_land": hit,
        "on_curve": F.col("lands_t3") >= 3,
    })


def two_land_keep() -> Column:
    """Kept first hand with two lands (``lands`` is promoted or raw, as computed)."""
    return (F.col("num_mulligans") == 0) & (F.col("lands") == 2)


def third_land_features(accepted: DataFrame, sets: CardSets, promote: bool = True) -> DataFrame:
    """Every first game with the two-land-keep flag and the board features."""
    games = with_hand_features(first_games(accepted), sets, promote=promote)
    return with_board_features(games).withColumn("two_land_keep", two_land_keep())


def third_land_turn(accepted: DataFrame, sets: CardSets, promote: bool = True) -> DataFrame:
    """Kept two-land first hands with lands on the board at turns 3-5 and the third-land turn.

    With ``promote`` a two-land hand holding a land finder counts as three
    lands and is left out.
    """
    return third_land_features(accepted, sets, promote).where("two_land_keep").select(*THIRD_LAND_COLUMNS)
