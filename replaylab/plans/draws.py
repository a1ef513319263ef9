"""The draws study and the late-third-land study, as jobs over a folder of tables.

Each ``run_*`` job takes a session and the folder holding ``replays``,
``replay_files``, ``cards`` and ``land_finders`` and returns a lazy
DataFrame. The reports are roll-ups of ``operators.draws.draw_cells``; the
whole-study jobs write that small table once and derive every report from
the written copy, so the uploads are scanned once per study.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from replaylab.operators import draws as W
from replaylab.operators.decisions import file_decision_counts, promotion_audit
from replaylab.operators.features import cards_seen_by_turn, third_land_features, third_land_turn
from replaylab.operators.lookups import card_sets
from replaylab.plans.context import ReplayInputs
from replaylab.sources.sinks import cut_lineage, new_run_dir, write_reports


def study_cells(inputs: ReplayInputs, promote: bool, turns: Sequence[int] = W.STUDY_TURNS) -> DataFrame:
    games = third_land_features(inputs.accepted, inputs.sets, promote=promote)
    return W.draw_cells(games, inputs.sets, turns)


def written_cells(inputs: ReplayInputs, promote: bool, turns: Sequence[int]) -> DataFrame:
    """The study's cells, written to the shared folder and read back.

    The cells are small, and the reports on them plan in a fraction of a
    second from the written copy; planned on top of the per-game stage, the
    optimizer's constraint inference over the wide per-game projection takes
    minutes. The written copy also means a lost executor recomputes a report
    from the cells, not from the uploads.
    """
    return cut_lineage(inputs.spark, study_cells(inputs, promote, turns), "draw_cells")


def run_cards_seen_by_turn(spark: SparkSession, root: str) -> DataFrame:
    inputs = ReplayInputs(spark, root)
    return cards_seen_by_turn(inputs.accepted, inputs.sets)


def run_third_land_turn(spark: SparkSession, root: str, promote: bool = True) -> DataFrame:
    inputs = ReplayInputs(spark, root)
    return third_land_turn(inputs.accepted, inputs.sets, promote=promote)


def run_win_rate_by_third_land_turn(spark: SparkSession, root: str, promote: bool = True) -> DataFrame:
    cells = written_cells(ReplayInputs(spark, root), promote, turns=(3,))
    return W.win_rate_by_third_land_turn(cells, base_turn=3)


def run_win_rate_by_on_curve(spark: SparkSession, root: str, promote: bool = True) -> DataFrame:
    cells = written_cells(ReplayInputs(spark, root), promote, turns=(3,))
    return W.win_rate_by_on_curve(cells, base_turn=3)


def run_win_rate_by_lands_seen(spark: SparkSession, root: str) -> DataFrame:
    cells = written_cells(ReplayInputs(spark, root), promote=False, turns=W.LANDS_SEEN_TURNS)
    return W.win_rate_by_lands_seen(cells)


def run_win_rate_by_flood(spark: SparkSession, root: str) -> DataFrame:
    cells = written_cells(ReplayInputs(spark, root), promote=False, turns=W.FLOOD_TURNS)
    return W.win_rate_by_flood(cells)


def run_flood_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per turn (4, 6, 8) and seat: mean flood share and how flooded and land-light games fare."""
    inputs = ReplayInputs(spark, root)
    rows = cards_seen_by_turn(inputs.accepted, inputs.sets, turns=W.FLOOD_TURNS)
    return W.flood_summary(rows, base_turn=min(W.FLOOD_TURNS))


def run_flood_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per turn (3 to 8) and seat: how far the flood share of first games spreads."""
    inputs = ReplayInputs(spark, root)
    lands = card_sets(inputs.tables.cards, spark.createDataFrame([], "name string"))
    return W.flood_spread(cards_seen_by_turn(inputs.accepted, lands, turns=range(3, 9)))


def run_draws_and_flood_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole draws study, without land-finder promotion.

    Writes the upload manifest, the accepted rows, the study's cells and the
    lands-seen, third-land and on-curve tables to ``out_dir``; returns the
    flood table.
    """
    out_dir = out_dir or new_run_dir(spark, "draws_and_flood_analysis")
    inputs = ReplayInputs(spark, root)
    inputs.write_ingested(out_dir)
    write_reports(spark, {"draw_cells": study_cells(inputs, promote=False)}, out_dir)
    cells = spark.read.parquet(f"{out_dir}/draw_cells")
    base = min(W.STUDY_TURNS)
    write_reports(spark, {
        "win_rate_by_lands_seen": W.win_rate_by_lands_seen(cells),
        "win_rate_by_third_land_turn": W.win_rate_by_third_land_turn(cells, base),
        "win_rate_by_on_curve": W.win_rate_by_on_curve(cells, base),
        "win_rate_by_flood": W.win_rate_by_flood(cells),
    }, out_dir)
    return spark.read.parquet(f"{out_dir}/win_rate_by_flood")


def run_missed_land_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The late-third-land study, with land finders counted as a third land.

    Writes the upload manifest, the accepted rows, the promotion audit and the
    on-curve table to ``out_dir``; returns the win rate by third-land turn.
    """
    out_dir = out_dir or new_run_dir(spark, "missed_land_analysis")
    inputs = ReplayInputs(spark, root)
    inputs.write_ingested(out_dir)
    write_reports(spark, {"promotion_audit": promotion_audit(file_decision_counts(inputs.features)),
                          "draw_cells": study_cells(inputs, promote=True, turns=(3,))}, out_dir)
    cells = spark.read.parquet(f"{out_dir}/draw_cells")
    write_reports(spark, {
        "win_rate_by_on_curve": W.win_rate_by_on_curve(cells, 3),
        "win_rate_by_third_land_turn": W.win_rate_by_third_land_turn(cells, 3),
    }, out_dir)
    return spark.read.parquet(f"{out_dir}/win_rate_by_third_land_turn")
