"""Card-id sets used inside per-row expressions.

The land ids and the land-finder ids come from the card catalogue, which
lists the cards ever printed: a few thousand per game, tens of thousands at
most, however many games are logged. They are inlined into ``filter`` and
``exists`` lambdas, which Catalyst turns into hash-set lookups, so
classifying a hand needs no explode and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylab.sources.cards import card_catalogue, land_finder_ids

@dataclass(frozen=True)
class CardSets:
    """Land ids and land-finder ids of a catalogue."""

    land_ids: tuple[int, ...]
    finder_ids: tuple[int, ...]


def card_sets(cards: DataFrame, land_finders: DataFrame, lands_override: bool = False) -> CardSets:
    """Collect the id sets of a catalogue in one job.

    Only ids that are lands or land finders are brought back. With
    ``lands_override`` the land-finder cards count as lands too.
    """
    finders = land_finder_ids(cards, land_finders).select("id", F.lit(True).alias("is_finder"))
    flagged = (
        card_catalogue(cards)
        .join(finders, "id", "left")
        .select("id", "is_land", F.coalesce("is_finder", F.lit(False)).alias("is_finder"))
        .where(F.col("id").isNotNull() & (F.col("is_land") | F.col("is_finder")))
        .groupBy("id")
        .agg(F.bool_or("is_land").alias("is_land"), F.bool_or("is_finder").alias("is_finder"))
    )
    rows = flagged.collect()
    lands = sorted(r["id"] for r in rows if r["is_land"] or (lands_override and r["is_finder"]))
    found = sorted(r["id"] for r in rows if r["is_finder"])
    return CardSets(land_ids=tuple(lands), finder_ids=tuple(found))
