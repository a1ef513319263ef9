"""The reports by seat and land count, written in reading order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaylab.functions.flags import seat_label
from replaylab.operators import decisions as D
from replaylab.operators.skill import mulligan_stats_by_skill
from replaylab.plans.context import ReplayInputs
from replaylab.sources.sinks import cut_lineage, new_run_dir, read_report, replace_reports


def in_reading_order(report: DataFrame) -> DataFrame:
    """The rows by seat label, land count and, where there is one, skill bucket.

    These reports hold a row per seat, land count and bucket, however many
    games there are, so one sorted file holds each of them.
    """
    keys = [seat_label("on_play"), F.col("lands")] + [F.col(c) for c in report.columns if c == "bucket"]
    return report.repartition(1).sortWithinPartitions(*keys)


def run_ordered_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the three reports to ``out_dir``, replacing earlier ones, and list their lines in order."""
    out_dir = out_dir or new_run_dir(spark, "ordered_reports")
    inputs = ReplayInputs(spark, root)
    inputs.write_ingested(new_run_dir(spark, "ordered_reports_rows"))
    counts = cut_lineage(spark, inputs.counts(), "decision_counts")
    reports = {
        "mulligan_stats": D.mulligan_stats(counts),
        "decision_table": D.decision_table(counts).select(
            "on_play", "play_draw", "lands", "winrate_if_keep", "winrate_if_mulligan", "keep_advantage"),
        "mulligan_stats_by_skill": mulligan_stats_by_skill(inputs.features, inputs.games),
    }
    replace_reports(spark, {name: in_reading_order(df) for name, df in reports.items()}, out_dir)
    lines = []
    for name in reports:
        written = read_report(spark, out_dir, name)
        bucket = F.col("bucket") if "bucket" in written.columns else F.lit(None).cast("double")
        lines.append(written.select(F.lit(name).alias("report"), seat_label("on_play").alias("play_draw"), "lands",
                                    bucket.alias("bucket")))
    order = Window.partitionBy("report").orderBy("play_draw", "lands", "bucket")
    return reduce(DataFrame.unionByName, lines).select(
        "report", F.row_number().over(order).alias("position"), "play_draw", "lands", "bucket")
