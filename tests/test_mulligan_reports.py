"""Keep-or-mulligan jobs against their DuckDB reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from replaylab.functions.cards import count_members
from replaylab.plans import mulligans as M
from replaylab.plans import mulligans_sql as S
from tests.conftest import assert_same_rows, duck_for, table_dir

CASES = [
    (M.run_overall_win_rate, S.OVERALL_WIN_RATE_SQL),
    (M.run_mulligan_win_rate_by_seat, S.MULLIGAN_WIN_RATE_BY_SEAT_SQL),
    (M.run_keep_win_rate_by_seat, S.KEEP_WIN_RATE_BY_SEAT_SQL),
    (M.run_mulligan_rate_by_seat, S.MULLIGAN_RATE_BY_SEAT_SQL),
    (M.run_opponent_mulligan_rate_by_seat, S.OPPONENT_MULLIGAN_RATE_BY_SEAT_SQL),
    (M.run_mulligan_stats, S.MULLIGAN_STATS_SQL),
    (M.run_keep_win_rate_by_lands, S.KEEP_WIN_RATE_BY_LANDS_SQL),
    (M.run_keep_win_rate_by_seat_lands, S.KEEP_WIN_RATE_BY_SEAT_LANDS_SQL),
    (M.run_decision_stats, S.DECISION_STATS_SQL),
    (M.run_mulligan_matchup, S.MULLIGAN_MATCHUP_SQL),
    (M.run_opponent_mulligan_response, S.OPPONENT_MULLIGAN_RESPONSE_SQL),
    (M.run_player_mulligan_response, S.PLAYER_MULLIGAN_RESPONSE_SQL),
    (M.run_cohort_sizes, S.COHORT_SIZES_SQL),
    (M.run_game_features, S.GAME_FEATURES_SQL),
    (M.run_hand_land_counts, S.HAND_LAND_COUNTS_SQL),
    (M.run_promotion_audit, S.PROMOTION_AUDIT_SQL),
    (M.run_zero_land_keeps, S.ZERO_LAND_KEEPS_SQL),
    (M.run_decision_table, S.DECISION_TABLE_SQL),
    (M.run_keep_and_mulligan_stats, S.KEEP_AND_MULLIGAN_STATS_SQL),
    (M.run_decision_table_by_expansion, S.DECISION_TABLE_BY_EXPANSION_SQL),
    (M.run_win_rate_by_mulligan_depth, S.WIN_RATE_BY_MULLIGAN_DEPTH_SQL),
    (M.run_win_rate_by_kept_lands, S.WIN_RATE_BY_KEPT_LANDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    root = table_dir(folder)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def test_flagship_shape(spark):
    df = M.run_decision_table(spark, table_dir("sf0.01"))
    assert df.columns == ["on_play", "play_draw", "lands", "winrate_if_keep", "winrate_if_mulligan",
                          "keep_advantage"]
    rows = df.collect()
    assert {r.play_draw for r in rows} <= {"Play", "Draw"}
    # A cell nobody kept stays in the table with a null keep rate.
    assert all((r.keep_advantage is None) == (r.winrate_if_keep is None or r.winrate_if_mulligan is None)
               for r in rows)


def test_rescaled_win_rate_averages_one_half(spark):
    root = table_dir("sf0.01")
    overall = M.run_overall_win_rate(spark, root).first()
    stats = M.run_decision_stats(spark, root).collect()
    games = sum(r.games for r in stats)
    wins = sum(r.winrate * r.games for r in stats)
    assert games == overall.games
    assert abs(wins / games * overall.k - 0.5) < 1e-12


def test_keeps_plus_mulligans_equal_games(spark):
    rows = M.run_mulligan_stats(spark, table_dir("sf0.01")).collect()
    kept = M.run_keep_win_rate_by_seat_lands(spark, table_dir("sf0.01")).collect()
    kept_by_cell = {(r.on_play, r.lands): r.games for r in kept}
    for r in rows:
        assert kept_by_cell.get((r.on_play, r.lands), 0) + r.mulligans == r.games


def test_null_hands_have_no_lands_without_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        hands = spark.createDataFrame([([1, 2],), (None,)], "ids array<bigint>")
        assert sorted(r[0] for r in hands.select(count_members("ids", [1])).collect()) == [0, 1]
        con = duck_for(table_dir("sf0.001"))
        assert_same_rows(M.run_zero_land_keeps(spark, table_dir("sf0.001")), con, S.ZERO_LAND_KEEPS_SQL)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
