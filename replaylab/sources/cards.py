"""Card catalogue, land-finder list and saved card-search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def card_catalogue(cards: DataFrame) -> DataFrame:
    """Catalogue rows with ``is_land``.

    A card is a land when ``types`` contains ``Land`` with that exact case;
    blanks around ``types`` do not matter, a null ``types`` is not a land.
    """
    return cards.select(
        F.col("id").cast("bigint").alias("id"),
        "name",
        "types",
        F.coalesce(F.col("types").contains("Land"), F.lit(False)).alias("is_land"),
    )


def finder_names(land_finders: DataFrame) -> DataFrame:
    """Distinct non-null land-finder names, compared later by exact equality."""
    return land_finders.select("name").where(F.col("name").isNotNull()).distinct()


def land_finder_ids(cards: DataFrame, land_finders: DataFrame) -> DataFrame:
    """Every catalogue id whose name equals a listed land-finder name exactly.

    Reprints share a name, so one name can resolve to several ids; a name
    listed twice still yields each id once. The join is a semi join, so the
    planner broadcasts the name list when its size allows and shuffles
    otherwise.
    """
    return cards.select(F.col("id").cast("bigint").alias("id"), "name").join(
        finder_names(land_finders), "name", "left_semi"
    ).select("id", "name")


def override_land_flags(cards: DataFrame, land_finders: DataFrame) -> DataFrame:
    """Catalogue variant in which land-finder cards count as lands too."""
    finders = land_finder_ids(cards, land_finders).select("id", F.lit(True).alias("_finder"))
    return (
        card_catalogue(cards)
        .join(finders, "id", "left")
        .select("id", (F.col("is_land") | F.coalesce("_finder", F.lit(False))).alias("is_land"))
    )


def card_names_from_pages(card_pages: DataFrame) -> DataFrame:
    """Flatten saved card-search pages to one row per listed card.

    ``position`` is the 1-based index within the page's ``data``; pages with
    null or empty ``data`` give no rows.
    """
    return card_pages.select("page_id", F.posexplode("data").alias("pos", "card")).select(
        F.col("page_id").cast("bigint").alias("page_id"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("card.id").cast("bigint").alias("id"),
        F.col("card.name").alias("name"),
        F.col("card.types").alias("types"),
    )
