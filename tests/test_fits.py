"""Hand-quality fits against an independent evaluation with ``statistics.NormalDist``."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from replaylab.functions.stats import norm_ppf, truncated_normal_fit
from replaylab.plans import mulligans as M
from tests.conftest import table_dir

STD = NormalDist()


def python_fit(cutoff: float, kept: float, rate: float) -> tuple[float, float] | tuple[None, None]:
    if cutoff is None or kept is None or rate is None or not 0 < rate < 1:
        return None, None
    z = STD.inv_cdf(rate)
    lam = STD.pdf(z) / (1 - rate)
    stddev = (kept - cutoff) / (lam - z)
    return cutoff - stddev * z, stddev


def test_quantile_matches_normaldist(spark):
    points = [1e-15, 1e-9, 1e-4, 0.0123, 0.02425, 0.075, 0.2, 0.4999, 0.5, 0.5001, 0.77, 0.925, 0.97575,
              0.999, 1 - 1e-9]
    df = spark.createDataFrame([(p,) for p in points], "p double")
    got = [r[0] for r in df.select(norm_ppf(F.col("p"))).collect()]
    for p, z in zip(points, got):
        assert z == pytest.approx(STD.inv_cdf(p), abs=1e-9), p


def test_quantile_is_null_outside_the_open_interval(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-0.5,), (None,)], "p double")
    assert [r[0] for r in df.select(norm_ppf(F.col("p"))).collect()] == [None, None, None, None]


# Worked fits from two large draft datasets (inputs and outputs rounded to
# six places): cutoff, kept win rate, mulligan rate, mean, stddev.
WORKED_FITS = [
    (0.388944, 0.500108, 0.139966, 0.478630, 0.083006),
    (0.414710, 0.571974, 0.055030, 0.561179, 0.091662),
    (0.388944, 0.360740, 0.755303, 0.421846, -0.047596),
    (0.414710, 0.195848, 0.997484, 2.478394, -0.735719),
    (0.360619, 0.502115, 0.079169, 0.487687, 0.090075),
]


def _fit_rows(spark, rows):
    df = spark.createDataFrame([r[:3] for r in rows], "c double, m double, p double")
    with_z = df.withColumn("z", norm_ppf(F.col("p")))
    mean, stddev = truncated_normal_fit(F.col("c"), F.col("m"), F.col("p"), F.col("z"))
    return with_z.select(mean.alias("mean"), stddev.alias("stddev")).collect()


def test_worked_fits_are_reproduced(spark):
    for row, (mean, stddev) in zip(WORKED_FITS, _fit_rows(spark, WORKED_FITS)):
        assert mean == pytest.approx(row[3], abs=5e-5)
        assert stddev == pytest.approx(row[4], abs=5e-5)


def test_fit_edges_give_nulls_and_keep_the_sign(spark):
    rows = [(0.4, 0.5, 0.0), (0.4, 0.5, 1.0), (0.4, 0.3, 0.5), (0.4, None, 0.5)]
    got = _fit_rows(spark, rows)
    assert got[0] == (None, None) and got[1] == (None, None) and got[3] == (None, None)
    assert got[2]["stddev"] < 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_hand_quality_fit_matches_python(spark, folder):
    root = table_dir(folder)
    stats = {(r["on_play"], r["lands"]): r for r in M.run_keep_and_mulligan_stats(spark, root).collect()}
    fit = M.run_hand_quality_fit(spark, root).collect()
    assert len(fit) == len(stats)
    for r in fit:
        s = stats[(r["on_play"], r["lands"])]
        mean, stddev = python_fit(s["cutoff"], s["kept_winrate"], s["mulligan_rate"])
        if mean is None:
            assert r["mean"] is None and r["stddev"] is None
        else:
            assert math.isclose(r["mean"], mean, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r["stddev"], stddev, rel_tol=1e-9, abs_tol=1e-9)


def test_wide_layout_and_overall_fit(spark):
    root = table_dir("sf0.01")
    fit = {(r["on_play"], r["lands"]): r for r in M.run_hand_quality_fit(spark, root).collect()}
    for r in M.run_hand_quality_wide(spark, root).collect():
        for seat, suffix in ((0, "draw"), (1, "play")):
            cell = fit.get((seat, r["lands"]))
            assert r[f"mean_{suffix}"] == (cell["mean"] if cell else None)
            assert r[f"stddev_{suffix}"] == (cell["stddev"] if cell else None)
    for r in M.run_overall_hand_quality(spark, root).collect():
        mean, stddev = python_fit(r["cutoff"], r["kept_winrate"], r["mulligan_rate"])
        assert math.isclose(r["mean"], mean, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["stddev"], stddev, rel_tol=1e-9, abs_tol=1e-9)
