"""Reports on dealt hands, mulligan decisions and whole matches, as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.operators import fair_play as P
from replaylab.operators.lookups import card_sets
from replaylab.plans.context import ReplayInputs
from replaylab.sources.replays import accepted_replays


def run_opening_hand_fairness(spark: SparkSession, root: str) -> DataFrame:
    """Per event type, whether first hands have the land counts of a fair shuffle."""
    inputs = ReplayInputs(spark, root, keep=("event_type",))
    lands = card_sets(inputs.tables.cards, spark.createDataFrame([], "name string")).land_ids
    return P.opening_hand_fairness(inputs.accepted, lands)


def run_match_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """What a mulligan in the first game costs over the match."""
    inputs = ReplayInputs(spark, root)
    replays = inputs.tables.replays
    # A null adds nothing to the hash, so where the nulls are is hashed too.
    whole_row = F.xxhash64(*replays.columns, *[F.col(name).isNull() for name in replays.columns])
    return P.match_win_rates(accepted_replays(replays.withColumn("row_hash", whole_row), inputs.ingest.manifest, keep=("row_hash",)))


def run_mulligan_policy(spark: SparkSession, root: str) -> DataFrame:
    """The best keep-or-mulligan policy for every hand that a player can be offered."""
    inputs = ReplayInputs(spark, root)
    return P.mulligan_policy(P.offered_hands(inputs.accepted, inputs.sets))
