"""The skill study: does a stronger player mulligan differently?

Jobs take a session and the folder holding ``replays``, ``replay_files``,
``games``, ``cards`` and ``land_finders``. The regression and chart tables
are computed from the small skill cell table (``mulligan_stats_by_skill``);
the whole-study job writes the cells once and derives every table from the
written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replaylab.operators import skill as K
from replaylab.operators.joins import join_stored, store_for_joining
from replaylab.plans.context import ReplayInputs
from replaylab.sources.sinks import cut_lineage, new_run_dir, write_reports


def _cells(inputs: ReplayInputs) -> DataFrame:
    return K.mulligan_stats_by_skill(inputs.features, inputs.games)


def _written_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cells from a written copy, for reports that use them more than once."""
    return cut_lineage(spark, _cells(ReplayInputs(spark, root)), "skill_cells")


def run_attach_skill(spark: SparkSession, root: str) -> DataFrame:
    inputs = ReplayInputs(spark, root)
    return K.attach_skill(inputs.first_games, inputs.games)


def store_skill_tables(spark: SparkSession, root: str, names: tuple[str, str], out_dir: str | None = None, buckets: int = 200) -> None:
    """Store first games and player facts for many skill queries, as the tables ``names`` in buckets by match."""
    out_dir = out_dir or new_run_dir(spark, "skill_tables")
    inputs = ReplayInputs(spark, root)
    inputs.write_ingested(out_dir)
    store_for_joining(inputs.first_games, K.first_game_facts(inputs.games), K.JOIN_KEYS, names, out_dir, buckets)


def attach_stored_skill(spark: SparkSession, names: tuple[str, str]) -> DataFrame:
    """The rows of ``run_attach_skill`` from the tables of ``store_skill_tables``, without a shuffle."""
    return join_stored(spark, K.JOIN_KEYS, names).select(*K.ATTACH_COLUMNS)


def run_skill_join_audit(spark: SparkSession, root: str) -> DataFrame:
    inputs = ReplayInputs(spark, root)
    return K.skill_join_audit(inputs.first_games, inputs.games)


def run_mulligan_stats_by_skill(spark: SparkSession, root: str) -> DataFrame:
    return _cells(ReplayInputs(spark, root))


def run_mulligan_rate_by_skill_seat(spark: SparkSession, root: str) -> DataFrame:
    inputs = ReplayInputs(spark, root)
    return K.mulligan_rate_by_skill_seat(inputs.features, inputs.games)


def run_keep_advantage_at_equal_skill(spark: SparkSession, root: str) -> DataFrame:
    """Whether keeping beats mulliganing once player strength is held equal."""
    inputs = ReplayInputs(spark, root)
    return K.keep_advantage_at_equal_skill(inputs.features, inputs.games)


def run_observed_land_counts(spark: SparkSession, root: str) -> DataFrame:
    return K.observed_land_counts(_cells(ReplayInputs(spark, root)))


def _fit(spark: SparkSession, root: str) -> DataFrame:
    return K.skill_regression(_cells(ReplayInputs(spark, root)))


def run_skill_regression(spark: SparkSession, root: str) -> DataFrame:
    return _fit(spark, root).drop("avg_mull_rate")


def run_ideal_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return K.ideal_vs_actual(_fit(spark, root))


def run_skill_slopes(spark: SparkSession, root: str) -> DataFrame:
    return K.skill_slopes(_fit(spark, root))


def run_regression_summary(spark: SparkSession, root: str) -> DataFrame:
    return K.regression_summary(_fit(spark, root))


def run_regression_points(spark: SparkSession, root: str) -> DataFrame:
    cells = _written_cells(spark, root)
    return K.regression_points(cells, K.skill_regression(cells))


def run_regression_lines(spark: SparkSession, root: str) -> DataFrame:
    cells = _written_cells(spark, root)
    fit = K.skill_regression(cells)
    return K.regression_lines(K.regression_points(cells, fit), fit)


def skill_model(fit: DataFrame) -> DataFrame:
    """The model table: the fit with the ideal-versus-actual columns."""
    ideal = K.ideal_vs_actual(fit).select("on_play", "lands", "predicted_70", "diff_from_avg")
    return fit.join(ideal, ["on_play", "lands"]).select(
        "on_play", "lands", "n_points", "slope", "intercept", "r_squared", "avg_mull_rate",
        "predicted_70", "diff_from_avg")


def run_skill_regression_analysis(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole skill study.

    Writes the upload manifest, the accepted rows, the typed game facts, the
    skill cells, the model table and the chart data (points, lines, slopes, summary) to
    ``out_dir``; returns the model table read back.
    """
    out_dir = out_dir or new_run_dir(spark, "skill_regression_analysis")
    inputs = ReplayInputs(spark, root)
    inputs.write_ingested(out_dir)
    write_reports(spark, {"games": inputs.games,
                          "mulligan_stats_by_skill": _cells(inputs)}, out_dir)
    cells = spark.read.parquet(f"{out_dir}/mulligan_stats_by_skill")
    fit = K.skill_regression(cells)
    write_reports(spark, {"skill_model": skill_model(fit)}, out_dir)
    model = spark.read.parquet(f"{out_dir}/skill_model")
    points = K.regression_points(cells, model)
    write_reports(spark, {
        "regression_points": points,
        "regression_lines": K.regression_lines(points, model),
        "skill_slopes": K.skill_slopes(model),
        "regression_summary": K.regression_summary(model),
    }, out_dir)
    return model
