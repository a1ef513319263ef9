"""Ingestion and catalogue jobs over a folder of tables.

``run_replay_ingest`` and ``run_games_ingest`` write typed tables (and the
upload manifest) to an output folder, by default a fresh folder under the
session's shared folder, and return the written table read back, so later
studies start from validated Parquet instead of the raw uploads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replaylab.plans.context import ReplayInputs
from replaylab.sources import cards as C
from replaylab.sources.replays import games_ingest, replay_manifest
from replaylab.sources.sinks import new_run_dir, write_reports
from replaylab.sources.tables import Tables


def run_replay_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate every upload, write the manifest and the accepted rows; return the accepted table."""
    out_dir = out_dir or new_run_dir(spark, "replay_ingest")
    inputs = ReplayInputs(spark, root)
    inputs.write_ingested(out_dir)
    return inputs.accepted


def run_replay_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return replay_manifest(t.replays, t.replay_files)


def run_games_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed game facts and return them read back."""
    out_dir = out_dir or new_run_dir(spark, "games_ingest")
    write_reports(spark, {"games": games_ingest(Tables(spark, root).games)}, out_dir)
    return spark.read.parquet(f"{out_dir}/games")


def run_card_catalogue_load(spark: SparkSession, root: str) -> DataFrame:
    return C.card_catalogue(Tables(spark, root).cards)


def run_land_finder_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.land_finder_ids(t.cards, t.land_finders)


def run_override_land_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.override_land_flags(t.cards, t.land_finders)


def run_card_names_from_pages(spark: SparkSession, root: str) -> DataFrame:
    return C.card_names_from_pages(Tables(spark, root).card_pages)
