"""Skill jobs against their DuckDB reference SQL, and the regression against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from replaylab.operators import skill as K
from replaylab.operators.joins import skew_safe_join
from replaylab.plans import skill as P
from replaylab.plans import skill_sql as S
from tests.conftest import assert_same_rows, duck_for, table_dir

CASES = [
    (P.run_attach_skill, S.ATTACH_SKILL_SQL),
    (P.run_skill_join_audit, S.SKILL_JOIN_AUDIT_SQL),
    (P.run_mulligan_stats_by_skill, S.MULLIGAN_STATS_BY_SKILL_SQL),
    (P.run_mulligan_rate_by_skill_seat, S.MULLIGAN_RATE_BY_SKILL_SEAT_SQL),
    (P.run_keep_advantage_at_equal_skill, S.KEEP_ADVANTAGE_AT_EQUAL_SKILL_SQL),
    (P.run_observed_land_counts, S.OBSERVED_LAND_COUNTS_SQL),
    (P.run_skill_regression, S.SKILL_REGRESSION_SQL),
    (P.run_ideal_vs_actual, S.IDEAL_VS_ACTUAL_SQL),
    (P.run_skill_slopes, S.SKILL_SLOPES_SQL),
    (P.run_regression_summary, S.REGRESSION_SUMMARY_SQL),
    (P.run_regression_points, S.REGRESSION_POINTS_SQL),
    (P.run_regression_lines, S.REGRESSION_LINES_SQL),
    (P.run_skill_regression_analysis, S.SKILL_REGRESSION_ANALYSIS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    root = table_dir(folder)
    assert_same_rows(job(spark, root), duck_for(root), sql, places=8)


def test_regression_matches_numpy_weighted_fit(spark):
    root = table_dir("sf0.1")
    cells = P.run_mulligan_stats_by_skill(spark, root).toPandas()
    fit = {(r.on_play, r.lands): r for r in P.run_skill_regression(spark, root).collect()}
    assert fit
    for (seat, lands), r in fit.items():
        g = cells[(cells.on_play == seat) & (cells.lands == lands)]
        x, y, w = g.bucket.to_numpy(), g.mulligan_rate.to_numpy(), g.games.to_numpy().astype(float)
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(w))
        assert r.n_points == len(g)
        assert abs(r.slope - slope) < 1e-9 and abs(r.intercept - intercept) < 1e-9
        resid = y - (intercept + slope * x)
        r2 = 1 - np.sum(w * resid ** 2) / np.sum(w * (y - np.average(y, weights=w)) ** 2)
        assert abs(r.r_squared - r2) < 1e-9


def test_skew_safe_join_equals_plain_join(spark):
    # Made-up keys: one hot key holds most rows, with repeats on both sides.
    left = spark.createDataFrame(
        [("hot", 1, i) for i in range(300)] + [("cold", i % 5, i) for i in range(50)] + [(None, 1, 0)],
        "k string, m int, v int")
    right = spark.createDataFrame(
        [("hot", 1, "a"), ("hot", 1, "b"), ("cold", 2, "c"), ("cold", 9, "d"), (None, 1, "e")],
        "k string, m int, w string")
    expected = sorted(left.join(right, ["k", "m"]).collect())
    got = skew_safe_join(left, right, ["k", "m"], salts=4, hot_rows=50, fraction=1.0)
    assert sorted(got.collect()) == expected
    assert len(expected) == 600 + 10


def test_attach_skill_split_path_matches_reference(spark):
    root = table_dir("sf0.01")
    inputs = P.ReplayInputs(spark, root)
    games = K.first_game_facts(inputs.games)
    left = inputs.features.select(*K.ATTACH_COLUMNS[:-1])
    split = skew_safe_join(left, games, K.JOIN_KEYS, salts=3, hot_rows=20, fraction=0.5)
    plain = left.join(games, K.JOIN_KEYS)
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
    assert split.where(F.col("draft_id") == "0" * 32).count() > 0
