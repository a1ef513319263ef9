"""Draws and late-third-land jobs against their DuckDB reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replaylab.plans import draws as D
from replaylab.plans import draws_sql as S
from tests.conftest import assert_same_rows, duck_for, table_dir


def _unpromoted(job):
    def run(spark, root):
        return job(spark, root, promote=False)
    run.__name__ = job.__name__ + "_unpromoted"
    return run


CASES = [
    (D.run_cards_seen_by_turn, S.CARDS_SEEN_BY_TURN_SQL),
    (D.run_third_land_turn, S.THIRD_LAND_TURN_SQL),
    (D.run_win_rate_by_third_land_turn, S.WIN_RATE_BY_THIRD_LAND_TURN_SQL),
    (D.run_win_rate_by_on_curve, S.WIN_RATE_BY_ON_CURVE_SQL),
    (_unpromoted(D.run_win_rate_by_third_land_turn), S.win_rate_by_third_land_turn_sql(False)),
    (_unpromoted(D.run_win_rate_by_on_curve), S.win_rate_by_on_curve_sql(False)),
    (D.run_win_rate_by_lands_seen, S.WIN_RATE_BY_LANDS_SEEN_SQL),
    (D.run_win_rate_by_flood, S.WIN_RATE_BY_FLOOD_SQL),
    (D.run_draws_and_flood_analysis, S.DRAWS_AND_FLOOD_ANALYSIS_SQL),
    (D.run_missed_land_analysis, S.MISSED_LAND_ANALYSIS_SQL),
    (D.run_flood_summary, S.FLOOD_SUMMARY_SQL),
    (D.run_flood_spread, S.FLOOD_SPREAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    root = table_dir(folder)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def test_lands_plus_spells_is_seven_plus_draws(spark):
    rows = D.run_cards_seen_by_turn(spark, table_dir("sf0.01"))
    bad = rows.where((F.col("lands_seen") + F.col("spells_seen") < 7) | (F.col("flood") < 0) | (F.col("flood") > 1))
    assert bad.count() == 0
    # Every game (repeats included) has one row per turn.
    per_game = rows.groupBy("source_file", "draft_id", "match_number", "on_play", "won").agg(
        F.count("*").alias("n"))
    assert per_game.where("n % 8 <> 0").count() == 0


def test_flood_grid_is_full(spark):
    rows = D.run_win_rate_by_flood(spark, table_dir("sf0.01")).collect()
    cells = {(r.turn, r.on_play) for r in rows}
    assert len(rows) == 20 * len(cells)
    assert all((r.games == 0) == (r.winrate is None) for r in rows)
