"""Shared inputs of the studies: validated uploads, card sets, features, counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.operators.decisions import decision_counts
from replaylab.operators.features import first_games, game_features, with_decision_flags
from replaylab.operators.lookups import CardSets, card_sets
from replaylab.session import tune_session
from replaylab.sources.replays import (
    IngestResult, accepted_replays, games_ingest, ingest_replays, keep_names, replay_manifest)
from replaylab.sources.sinks import write_reports
from replaylab.sources.tables import Tables


# Extra column carrying the first hand as written in the upload.
HAND1_TEXT = ("hand1_text", "candidate_hand_1")


class ReplayInputs:
    """Lazily built inputs of one study over the tables under ``root``.

    Each property is a lazy DataFrame (the card id sets excepted, which are
    small collected lists), so a study that uses only part of them reads only
    what it needs.
    """

    def __init__(self, spark: SparkSession, root: str, keep: Sequence[str | tuple[str, str]] = (),
                 lands_override: bool = False):
        tune_session(spark)
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self.keep = tuple(keep)
        self.lands_override = lands_override

    @cached_property
    def ingest(self) -> IngestResult:
        return ingest_replays(self.tables.replays, self.tables.replay_files, keep=self.keep)

    def write_ingested(self, out_dir: str) -> None:
        """Write the upload manifest and the accepted rows under ``out_dir``; all else is then built from these.

        The uploads are read once to be checked and once to be written, however
        many reports follow.
        """
        write_reports(self.spark, {"replay_file_manifest": replay_manifest(self.tables.replays, self.tables.replay_files)}, out_dir)
        manifest = self.spark.read.parquet(f"{out_dir}/replay_file_manifest")
        write_reports(self.spark, {"replays": accepted_replays(self.tables.replays, manifest, self.keep)}, out_dir)
        self.ingest = IngestResult(accepted=self.spark.read.parquet(f"{out_dir}/replays"), manifest=manifest)

    @property
    def accepted(self) -> DataFrame:
        return self.ingest.accepted

    @cached_property
    def first_games(self) -> DataFrame:
        return first_games(self.accepted)

    @cached_property
    def sets(self) -> CardSets:
        return card_sets(self.tables.cards, self.tables.land_finders, lands_override=self.lands_override)

    @cached_property
    def features(self) -> DataFrame:
        return game_features(self.accepted, self.sets, keep=keep_names(self.keep))

    def seat_counts(self) -> DataFrame:
        """Decision counts without land counts, for which no card needs to be looked up."""
        return decision_counts(with_decision_flags(self.first_games).withColumn("lands", F.lit(None).cast("int")))

    def counts(self, by: Sequence[str] = ()) -> DataFrame:
        return decision_counts(self.features, by)

    @cached_property
    def games(self) -> DataFrame:
        return games_ingest(self.tables.games)
