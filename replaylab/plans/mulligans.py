"""The keep-or-mulligan study and its reports, as jobs over a folder of tables.

Each ``run_*`` job takes a session and the folder holding the input tables
(``replays``, ``replay_files``, ``cards``, ``land_finders``) and returns a
lazy DataFrame. All of them share one plan shape: scan the uploads, validate
them per file, derive per-game features in one narrow stage, and roll up the
small decision count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylab.operators import decisions as D
from replaylab.operators import fits
from replaylab.operators.features import hand_land_counts
from replaylab.plans.context import HAND1_TEXT, ReplayInputs
from replaylab.sources.sinks import cut_lineage, new_run_dir, replace_reports, write_reports


def run_overall_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Mean win rate of all first games and the factor rescaling it to one half."""
    inputs = ReplayInputs(spark, root)
    games = inputs.first_games
    agg = games.agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("won").alias("mean_wr"),
    )
    return agg.select("games", "mean_wr", F.try_divide(F.lit(0.5), F.col("mean_wr")).alias("k"))


def run_mulligan_win_rate_by_seat(spark: SparkSession, root: str) -> DataFrame:
    return D.mulligan_win_rate_by_seat(ReplayInputs(spark, root).seat_counts()).select("on_play", "games", "winrate")


def run_keep_win_rate_by_seat(spark: SparkSession, root: str) -> DataFrame:
    return D.keep_win_rate_by_seat(ReplayInputs(spark, root).counts()).select("on_play", "games", "winrate")


def run_mulligan_rate_by_seat(spark: SparkSession, root: str) -> DataFrame:
    return D.mulligan_rate_by_seat(ReplayInputs(spark, root).seat_counts())


def run_opponent_mulligan_rate_by_seat(spark: SparkSession, root: str) -> DataFrame:
    return D.opponent_mulligan_rate_by_seat(ReplayInputs(spark, root).seat_counts())


def run_mulligan_stats(spark: SparkSession, root: str) -> DataFrame:
    return D.mulligan_stats(ReplayInputs(spark, root).counts())


def run_keep_win_rate_by_lands(spark: SparkSession, root: str) -> DataFrame:
    return D.keep_win_rate_by_lands(ReplayInputs(spark, root).counts()).select("lands", "games", "winrate")


def run_keep_win_rate_by_seat_lands(spark: SparkSession, root: str) -> DataFrame:
    return D.keep_win_rate_by_seat_lands(ReplayInputs(spark, root).counts()).select(
        "on_play", "lands", "games", "winrate")


def run_decision_stats(spark: SparkSession, root: str) -> DataFrame:
    return D.decision_stats(ReplayInputs(spark, root).counts())


def run_mulligan_matchup(spark: SparkSession, root: str) -> DataFrame:
    return D.mulligan_matchup(ReplayInputs(spark, root).seat_counts())


def run_opponent_mulligan_response(spark: SparkSession, root: str) -> DataFrame:
    return D.opponent_mulligan_response(ReplayInputs(spark, root).seat_counts())


def run_player_mulligan_response(spark: SparkSession, root: str) -> DataFrame:
    return D.player_mulligan_response(ReplayInputs(spark, root).seat_counts())


def run_win_rate_by_mulligan_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per seat, what each further mulligan costs: scaled win rate after 0, 1, 2 and 3 or more."""
    return D.win_rate_by_mulligan_depth(ReplayInputs(spark, root).features)


def run_win_rate_by_kept_lands(spark: SparkSession, root: str) -> DataFrame:
    """Per seat, scaled win rate by the land count of the hand finally kept, mulligans included."""
    return D.win_rate_by_kept_lands(ReplayInputs(spark, root).features)


def run_cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    return D.cohort_sizes(ReplayInputs(spark, root).counts())


def run_game_features(spark: SparkSession, root: str) -> DataFrame:
    return ReplayInputs(spark, root).features


def run_hand_land_counts(spark: SparkSession, root: str) -> DataFrame:
    """Land count of each candidate hand."""
    inputs = ReplayInputs(spark, root)
    return hand_land_counts(inputs.accepted, inputs.sets)


def zero_land_keeps(features: DataFrame) -> DataFrame:
    """Kept first hands with no lands, null hands included, with their file.

    ``features`` carries the first hand as written in the upload
    (``hand1_text``, see ``HAND1_TEXT``).
    """
    return features.where(F.col("kept_7") & (F.col("hand1_lands_raw") == 0)).select(
        "source_file", "draft_id", "match_number", F.col("hand1_text").alias("candidate_hand_1"))


def run_promotion_audit(spark: SparkSession, root: str) -> DataFrame:
    return D.promotion_audit(D.file_decision_counts(ReplayInputs(spark, root).features))


def run_zero_land_keeps(spark: SparkSession, root: str) -> DataFrame:
    return zero_land_keeps(ReplayInputs(spark, root, keep=(HAND1_TEXT,)).features)


def run_decision_table(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: per seat and land count, scaled keep and mulligan win rates and the keep advantage."""
    table = D.decision_table(ReplayInputs(spark, root).counts())
    return table.select("on_play", "play_draw", "lands", "winrate_if_keep", "winrate_if_mulligan",
                        "keep_advantage")


def run_keep_and_mulligan_stats(spark: SparkSession, root: str) -> DataFrame:
    return D.keep_and_mulligan_stats(ReplayInputs(spark, root).counts())


def run_hand_quality_fit(spark: SparkSession, root: str) -> DataFrame:
    return fits.hand_quality_fit(ReplayInputs(spark, root).counts())


def run_hand_quality_wide(spark: SparkSession, root: str) -> DataFrame:
    return fits.hand_quality_wide(fits.hand_quality_fit(ReplayInputs(spark, root).counts()))


def run_overall_hand_quality(spark: SparkSession, root: str) -> DataFrame:
    return fits.overall_hand_quality(ReplayInputs(spark, root).counts())


def run_decision_table_by_expansion(spark: SparkSession, root: str) -> DataFrame:
    """The decision table per (expansion, event_type), with k computed within each."""
    by = ("expansion", "event_type")
    table = D.decision_table(ReplayInputs(spark, root, keep=by).counts(by), by)
    return table.select(*by, "on_play", "lands", "games", "winrate_if_keep", "winrate_if_mulligan",
                        "keep_advantage")


def run_hand_quality_fit_by_expansion(spark: SparkSession, root: str) -> DataFrame:
    by = ("expansion",)
    return fits.hand_quality_fit(ReplayInputs(spark, root, keep=by).counts(by), by)


def mulligan_study(file_counts: DataFrame, features: DataFrame) -> dict[str, DataFrame]:
    """All report tables of the keep-or-mulligan study.

    Every table but the zero-land list is a roll-up of ``file_counts``
    (``operators.decisions.file_decision_counts``); ``features`` must carry
    ``hand1_text`` and is read only for the zero-land list.
    """
    counts = D.roll_up_files(file_counts)
    fit = fits.hand_quality_fit(counts)
    return {
        "mulligan_stats": D.mulligan_stats(counts),
        "decision_table": D.decision_table(counts).select(
            "on_play", "play_draw", "lands", "winrate_if_keep", "winrate_if_mulligan", "keep_advantage"),
        "keep_and_mulligan_stats": D.keep_and_mulligan_stats(counts),
        "hand_quality_wide": fits.hand_quality_wide(fit),
        "mulligan_matchup": D.mulligan_matchup(counts),
        "opponent_mulligan_response": D.opponent_mulligan_response(counts),
        "player_mulligan_response": D.player_mulligan_response(counts),
        "promotion_audit": D.promotion_audit(file_counts),
        "zero_land_keeps": zero_land_keeps(features),
    }


def mulligan_analysis(counts: DataFrame) -> DataFrame:
    """Per seat and land count: games, mulligan rate, keep and mulligan win rates, the fit."""
    table = D.decision_table(counts)
    fit = fits.hand_quality_fit(counts)
    return table.join(fit, ["on_play", "lands"], "left").select(
        "on_play", "play_draw", "lands", "games", "mulligan_rate", "winrate_if_keep",
        "winrate_if_mulligan", "keep_advantage", "mean", "stddev",
    )


def run_mulligan_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole keep-or-mulligan study.

    Writes the upload manifest, the accepted rows, the per-upload count table
    and every report table to ``out_dir`` (a fresh folder under the shared
    folder by default), then returns the combined per-cell table. All but the
    zero-land list are roll-ups of the written count table.
    """
    out_dir = out_dir or new_run_dir(spark, "mulligan_analysis")
    inputs = ReplayInputs(spark, root, keep=(HAND1_TEXT,))
    inputs.write_ingested(out_dir)
    write_reports(spark, {"file_decision_counts": D.file_decision_counts(inputs.features)}, out_dir)
    file_counts = spark.read.parquet(f"{out_dir}/file_decision_counts")
    write_reports(spark, mulligan_study(file_counts, inputs.features), out_dir)
    return mulligan_analysis(D.roll_up_files(file_counts))


def run_report_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the study's report tables to ``out_dir``, replacing earlier ones, and list each with its row count.

    ``sources.sinks.read_report`` reads them.
    """
    out_dir = out_dir or new_run_dir(spark, "report_export")
    inputs = ReplayInputs(spark, root, keep=(HAND1_TEXT,))
    inputs.write_ingested(new_run_dir(spark, "report_export_rows"))
    file_counts = cut_lineage(spark, D.file_decision_counts(inputs.features), "file_decision_counts")
    return replace_reports(spark, mulligan_study(file_counts, inputs.features), out_dir)
