"""Reports on single cards, as jobs over a folder of tables.

Each job reads the uploads' games once, writes their small count table to the
shared folder, and builds the report from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replaylab.operators import card_reports as R
from replaylab.plans.context import ReplayInputs
from replaylab.sources.sinks import cut_lineage


def run_card_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogue card, how often games show it and how often those are won."""
    inputs = ReplayInputs(spark, root)
    appearances = cut_lineage(spark, R.card_appearances(inputs.first_games), "card_appearances")
    return R.card_performance(appearances, inputs.tables.cards)


def run_land_finder_review(spark: SparkSession, root: str) -> DataFrame:
    """Which nonland cards let a kept two-land hand do as well as a three-land one."""
    inputs = ReplayInputs(spark, root)
    counts = cut_lineage(spark, R.kept_hand_counts(inputs.first_games, inputs.sets, inputs.tables.cards), "kept_hand_counts")
    return R.land_finder_review(counts, inputs.tables.land_finders)
