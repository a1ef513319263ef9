"""How single cards fare: win rates per card, and how good each land finder is.

Both reports first reduce the games to counts, combined before the shuffle,
so a card that most decks play costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylab.columns import DRAW_COLUMNS, HAND_COLUMNS
from replaylab.functions.cards import count_members
from replaylab.operators.features import kept_hand, with_board_features
from replaylab.operators.lookups import CardSets
from replaylab.sources.cards import card_catalogue, finder_names


def _ids(cards: Column) -> Column:
    """The ids of a card array; a null array holds none."""
    return F.array_compact(F.coalesce(cards, F.array().cast("array<bigint>")))


def _rate(wins: Column, games: Column) -> Column:
    return F.try_divide(wins.cast("double"), games)


def card_appearances(games: DataFrame) -> DataFrame:
    """Games and wins per card ``id`` and ``place``: ``opening`` hand or later ``drawn``.

    A game counts once per card, and as ``opening`` if the card shows in both
    places. One more row, with a null id and the place ``game``, counts all games.
    """
    opening = F.array_distinct(_ids(kept_hand(F.col("num_mulligans"))))
    drawn = F.flatten(F.array(*[_ids(F.col(c)) for c in DRAW_COLUMNS]))
    sides = games.select("won", opening.alias("opening"), drawn.alias("drawn"))

    def placed(ids: Column, place: str) -> Column:
        return F.transform(ids, lambda x: F.struct(x.alias("id"), F.lit(place).alias("place")))

    shown = F.concat(
        placed(F.col("opening"), "opening"),
        placed(F.array_except("drawn", "opening"), "drawn"),
        placed(F.array(F.lit(None).cast("bigint")), "game"),
    )
    return sides.select("won", F.explode(shown).alias("card")).groupBy("card.id", "card.place").agg(
        F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))


def card_performance(appearances: DataFrame, cards: DataFrame) -> DataFrame:
    """Per catalogue row, games and scaled win rates with the card in the opening hand, drawn later, and either."""
    k = appearances.where(F.col("place") == "game").agg(
        F.try_divide(F.lit(0.5) * F.sum("games"), F.sum("wins")).alias("k"))

    def total(value: str, place: str) -> Column:
        return F.sum(F.when(F.col("place") == place, F.col(value)).otherwise(0))

    per_card = appearances.where(F.col("id").isNotNull()).groupBy("id").agg(
        *[total(value, place).alias(f"{place}_{value}") for place in ("opening", "drawn") for value in ("games", "wins")])
    found = cards.select(F.col("id").cast("bigint").alias("id"), "name", "expansion").join(per_card, "id", "left").fillna(
        0, ["opening_games", "opening_wins", "drawn_games", "drawn_wins"]).withColumns({
            "seen_games": F.col("opening_games") + F.col("drawn_games"),
            "seen_wins": F.col("opening_wins") + F.col("drawn_wins"),
            "k": k.scalar(),
        })
    rates = [c for place in ("opening", "drawn", "seen") for c in (
        F.col(f"{place}_games"),
        (_rate(F.col(f"{place}_wins"), F.col(f"{place}_games")) * F.col("k")).alias(f"{place}_winrate"))]
    return found.select("id", "name", "expansion", *rates)


def kept_hand_counts(games: DataFrame, sets: CardSets, cards: DataFrame) -> DataFrame:
    """Games, wins and games on curve per ``kept_lands`` and per ``name`` of a nonland card held.

    ``kept_lands`` is 2 or 3 for first hands kept with so many lands, else
    null. Cards are told apart in two-land hands only; rows with a null
    ``name`` count every game once. A hand with several printings of a card
    counts for the one with the smallest id, so no hand has to be shuffled.
    """
    hand = HAND_COLUMNS[0]
    lands = count_members(hand, sets.land_ids)
    counted = with_board_features(games).withColumn(
        "kept_lands", F.when((F.col("num_mulligans") == 0) & lands.isin(2, 3), lands))
    spells = F.array_distinct(F.filter(_ids(F.col(hand)), lambda x: ~x.isin(list(sets.land_ids))))
    no_card = F.array(F.lit(None).cast("bigint"))
    held = counted.select("kept_lands", "won", "on_curve", F.when(F.col("kept_lands") == 2, F.concat(no_card, spells)).otherwise(no_card).alias("held"))
    printings = card_catalogue(cards).where(F.col("name").isNotNull() & F.col("id").isNotNull()).groupBy("name").agg(F.collect_set("id").alias("ids"))
    names = printings.select("name", F.explode("ids").alias("id"), "ids").select(
        "id", "name", F.filter("ids", lambda x: x < F.col("id")).alias("earlier"))
    shown = held.withColumn("id", F.explode("held")).join(names, "id", "left")
    first = F.col("name").isNotNull() & ~F.coalesce(F.arrays_overlap(F.array_compact("held"), "earlier"), F.lit(False))
    return shown.where(F.col("id").isNull() | first).groupBy("kept_lands", "name").agg(
        F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"), F.count_if("on_curve").alias("on_curve"))


def land_finder_review(counts: DataFrame, land_finders: DataFrame) -> DataFrame:
    """Per name of a nonland card in kept two-land hands, how these hands fare.

    Compares them with kept two-land hands without the card and with all kept
    three-land hands, and tells whether the land-finder list names the card.
    """
    def total(value: str, lands: int) -> Column:
        return F.sum(F.when(F.col("kept_lands") == lands, F.col(value)))

    overall = counts.where(F.col("name").isNull()).agg(F.struct(
        F.try_divide(F.lit(0.5) * F.sum("games"), F.sum("wins")).alias("k"),
        total("games", 2).alias("games"), total("wins", 2).alias("wins"),
        _rate(total("wins", 3), total("games", 3)).alias("three_lands")).alias("overall"))
    per_name = counts.where(F.col("name").isNotNull()).select("name", F.col("games").alias("hands"), "wins", "on_curve")
    listed = finder_names(land_finders).withColumn("listed", F.lit(True))
    rows = per_name.join(listed, "name", "left").withColumn("overall", overall.scalar())
    k, rate = F.col("overall.k"), _rate(F.col("wins"), F.col("hands"))
    without = _rate(F.col("overall.wins") - F.col("wins"), F.col("overall.games") - F.col("hands"))
    return rows.select(
        "name", F.coalesce("listed", F.lit(False)).alias("listed"), "hands",
        _rate(F.col("on_curve"), F.col("hands")).alias("on_curve_rate"),
        (rate * k).alias("winrate"),
        ((rate - without) * k).alias("gain_over_two_lands"),
        ((rate - F.col("overall.three_lands")) * k).alias("gap_to_three_lands"),
    )
