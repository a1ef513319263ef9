"""Whether hands are dealt fairly, which to keep, and what a mulligan costs over a match."""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.columns import HAND_COLUMNS
from replaylab.functions.cards import count_members
from replaylab.operators.features import first_games, with_hand_features
from replaylab.operators.lookups import CardSets

POLICY_TYPE = ("on_play int, mulligans int, lands int, hands bigint, kept bigint, keep_value double, mulligan_value double, advice string")
SAME_VALUE = 1e-9
MATCH = ["draft_id", "match_number"]


def opening_hand_fairness(accepted: DataFrame, land_ids: tuple[int, ...], deck: int = 40, deck_lands: int = 17, hand: int = 7) -> DataFrame:
    """Per ``event_type`` and land count, the share of first hands next to that of a fair shuffle.

    Only hands of ``hand`` cards count. ``z_score`` is the difference in
    standard errors. All land counts have a row, those never seen too.
    """
    fair = [comb(deck_lands, n) * comb(deck - deck_lands, hand - n) / comb(deck, hand) for n in range(hand + 1)]
    dealt = first_games(accepted).where(F.size(HAND_COLUMNS[0]) == hand).select(
        "event_type", count_members(HAND_COLUMNS[0], land_ids).alias("n_lands"))
    # One row per event type holds the counts of all its hands.
    counts = dealt.groupBy("event_type").agg(
        F.count("*").alias("n"), F.array(*[F.count_if(F.col("n_lands") == n) for n in range(hand + 1)]).alias("counts"))
    rows = counts.select("event_type", "n", F.posexplode("counts").alias("lands", "hands")).withColumns({
        "share": F.col("hands") / F.col("n"), "fair_share": F.element_at(F.array(*map(F.lit, fair)), F.col("lands") + 1)})
    error = F.sqrt(F.col("fair_share") * (1 - F.col("fair_share")) / F.col("n"))
    return rows.select("event_type", "lands", "hands", "share", "fair_share", ((F.col("share") - F.col("fair_share")) / error).alias("z_score"))


def match_win_rates(games: DataFrame) -> DataFrame:
    """Per seat and mulligan in game 1: how often that game and the whole match are won, and how often a lost one is turned around.

    ``games`` are typed rows of all games with ``row_hash``, by which repeated
    rows count once. Matches are left out that are undecided, lack a game 1,
    or hold a game number twice, as a placeholder id mixes many players.
    """
    single = games.select(*MATCH, "game_number", "on_play", "num_mulligans", "won", "row_hash").distinct()
    # Counting per game first leaves a few rows of an id that many matches share.
    numbered = single.groupBy(*MATCH, "game_number").agg(
        F.count("*").alias("n"), F.first("won").alias("won"), F.first("on_play").alias("on_play"), F.first("num_mulligans").alias("num_mulligans"))

    def first(name: str) -> Column:
        return F.max(F.when(F.col("game_number") == 1, F.col(name)))

    matches = numbered.groupBy(*MATCH).agg(
        F.max("n").alias("n"), F.sum("won").alias("wins"), F.sum(1 - F.col("won")).alias("losses"),
        first("on_play").alias("on_play"), (first("num_mulligans") > 0).alias("player_mulligan"), first("won").alias("won_first"))
    decided = matches.where("n = 1 and won_first is not null and greatest(wins, losses) >= 2 and wins <> losses").withColumn(
        "won", (F.col("wins") > F.col("losses")).cast("int"))
    return decided.groupBy("on_play", "player_mulligan").agg(
        F.count("*").alias("matches"), F.avg("won_first").alias("game1_winrate"), F.avg("won").alias("match_winrate"),
        F.avg(F.when(F.col("won_first") == 0, F.col("won"))).alias("comeback_rate"))


def offered_hands(accepted: DataFrame, sets: CardSets) -> DataFrame:
    """Per seat, number of mulligans before and land count: hands offered, hands kept, and games won with those."""
    games = with_hand_features(first_games(accepted), sets)
    taken = F.greatest(F.lit(0), F.least("num_mulligans", F.lit(len(HAND_COLUMNS) - 1)))
    lands = [F.col("lands"), *[count_members(name, sets.land_ids).cast("int") for name in HAND_COLUMNS[1:]]]
    counted = games.select("on_play", "won", taken.alias("taken"), F.array(*lands).alias("hands"))
    offers = counted.select("on_play", "won", "taken", F.posexplode(F.slice("hands", 1, F.col("taken") + 1)).alias("mulligans", "lands"))
    kept = F.col("mulligans") == F.col("taken")
    return offers.groupBy("on_play", "mulligans", "lands").agg(
        F.count("*").alias("hands"), F.count_if(kept).alias("kept"), F.coalesce(F.sum(F.when(kept, F.col("won"))), F.lit(0)).alias("wins"))


def mulligan_policy(offers: DataFrame) -> DataFrame:
    """For every hand that can be offered, whether keeping it beats mulliganing and playing on as well as possible.

    ``offers`` is the table of ``offered_hands``: a row for each seat, number
    of mulligans and land count, however many games there are. It is worked
    through from the last hand back to the first, as a mulligan is worth what
    the next hand is worth on average. Win rates are scaled to a mean of one half.
    """
    rows = sorted(offers.collect(), key=lambda row: -row.mulligans)
    games, wins = sum(row.kept for row in rows), sum(row.wins for row in rows)
    worth: dict[tuple[int, int], list[tuple[int, float]]] = {}
    policy = []
    for row in rows:
        keep = row.wins / row.kept * 0.5 * games / wins if row.kept and wins else None
        following = worth.get((row.on_play, row.mulligans + 1))
        gone = sum(n * value for n, value in following) / sum(n for n, _ in following) if following else None
        known = [value for value in (keep, gone) if value is not None]
        if known:
            worth.setdefault((row.on_play, row.mulligans), []).append((row.hands, max(known)))
        better = gone is None or keep is not None and keep >= gone - SAME_VALUE
        policy.append((row.on_play, row.mulligans, row.lands, row.hands, row.kept, keep, gone, "keep" if better else "mulligan"))
    return offers.sparkSession.createDataFrame(policy, POLICY_TYPE)
