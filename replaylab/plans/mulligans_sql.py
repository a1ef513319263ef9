"""DuckDB reference SQL for the keep-or-mulligan jobs (see ``common_sql``).

The hand-quality fits need a normal quantile, which DuckDB lacks, so they are
checked against Python's ``statistics.NormalDist`` in the tests instead.
"""

from __future__ import annotations

from replaylab.plans.common_sql import FEATURE_PARTS, with_ctes

K = "(SELECT k FROM scale)"
SEAT = "CASE on_play WHEN 1 THEN 'Play' WHEN 0 THEN 'Draw' END"


def _q(body: str) -> str:
    return with_ctes(*FEATURE_PARTS, body=body)


OVERALL_WIN_RATE_SQL = _q("""
SELECT CAST(count(*) AS BIGINT) AS games, avg(won) AS mean_wr,
       CASE WHEN avg(won) > 0 THEN CAST(0.5 AS DOUBLE) / avg(won) END AS k
FROM features
""")

MULLIGAN_WIN_RATE_BY_SEAT_SQL = _q(f"""
SELECT on_play, count(*) AS games, avg(won) * {K} AS winrate
FROM features WHERE player_mulligan GROUP BY on_play
""")

KEEP_WIN_RATE_BY_SEAT_SQL = _q(f"""
SELECT on_play, count(*) AS games, avg(won) * {K} AS winrate
FROM features WHERE kept_7 AND lands BETWEEN 2 AND 5 GROUP BY on_play
""")

MULLIGAN_RATE_BY_SEAT_SQL = _q("""
SELECT on_play, count(*) AS games, count(*) FILTER (WHERE player_mulligan) AS mulligans,
       count(*) FILTER (WHERE player_mulligan) / count(*) AS mulligan_rate
FROM features GROUP BY on_play
""")

OPPONENT_MULLIGAN_RATE_BY_SEAT_SQL = _q("""
SELECT CAST(1 - on_play AS INTEGER) AS opp_on_play, count(*) AS games,
       count(*) FILTER (WHERE opp_mulligan) / count(*) AS opp_mulligan_rate
FROM features GROUP BY 1
""")

MULLIGAN_STATS_SQL = _q(f"""
SELECT on_play, {SEAT} AS play_draw, lands, count(*) AS games,
       count(*) FILTER (WHERE player_mulligan) AS mulligans,
       count(*) FILTER (WHERE player_mulligan) / count(*) AS mulligan_rate
FROM features GROUP BY on_play, lands
""")

KEEP_WIN_RATE_BY_LANDS_SQL = _q(f"""
SELECT lands, count(*) AS games, avg(won) * {K} AS winrate
FROM features WHERE kept_7 GROUP BY lands
""")

KEEP_WIN_RATE_BY_SEAT_LANDS_SQL = _q(f"""
SELECT on_play, lands, count(*) AS games, avg(won) * {K} AS winrate
FROM features WHERE kept_7 GROUP BY on_play, lands
""")

DECISION_STATS_SQL = _q("""
SELECT on_play, lands, kept_7, count(*) AS games, avg(won) AS winrate
FROM features GROUP BY on_play, lands, kept_7
""")

MULLIGAN_MATCHUP_SQL = _q("""
SELECT player_mulligan, opp_mulligan, on_play, count(*) AS games, avg(won) AS winrate
FROM features GROUP BY player_mulligan, opp_mulligan, on_play
""")

OPPONENT_MULLIGAN_RESPONSE_SQL = _q("""
SELECT player_mulligan, count(*) AS games,
       count(*) FILTER (WHERE opp_mulligan) / count(*) AS percent_opp_mulligan
FROM features WHERE on_play = 1 GROUP BY player_mulligan
""")

PLAYER_MULLIGAN_RESPONSE_SQL = _q("""
SELECT opp_mulligan, count(*) AS games,
       count(*) FILTER (WHERE player_mulligan) / count(*) AS percent_player_mulligan
FROM features WHERE on_play = 0 GROUP BY opp_mulligan
""")

COHORT_SIZES_SQL = _q("""
SELECT 'mulliganed' AS cohort, count(*) FILTER (WHERE player_mulligan) AS games FROM features
UNION ALL SELECT 'kept', count(*) FILTER (WHERE kept_7) FROM features
UNION ALL SELECT 'kept_2_to_5', count(*) FILTER (WHERE kept_7 AND lands BETWEEN 2 AND 5) FROM features
UNION ALL SELECT 'kept_2', count(*) FILTER (WHERE kept_7 AND lands = 2) FROM features
UNION ALL SELECT 'on_play', count(*) FILTER (WHERE on_play = 1) FROM features
UNION ALL SELECT 'on_draw', count(*) FILTER (WHERE on_play = 0) FROM features
""")

GAME_FEATURES_SQL = _q("""
SELECT source_file, draft_id, match_number, on_play, num_mulligans, opp_num_mulligans, won,
       hand1_lands_raw, has_finder, lands, lands <> hand1_lands_raw AS promoted, kept_lands,
       kept_7, player_mulligan, opp_mulligan
FROM features
""")

HAND_LAND_COUNTS_SQL = _q("""
SELECT g.source_file, g.draft_id, g.match_number, g.num_mulligans,
       list(CAST(coalesce(h.lands, 0) AS INTEGER) ORDER BY gr.hand) AS hand_lands
FROM g1 g
JOIN (SELECT rid, unnest(range(1, 8)) AS hand FROM g1) gr ON gr.rid = g.rid
LEFT JOIN hand_lands h ON h.rid = gr.rid AND h.hand = gr.hand
GROUP BY g.rid, g.source_file, g.draft_id, g.match_number, g.num_mulligans
""")

PROMOTION_AUDIT_SQL = _q("""
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE lands <> hand1_lands_raw) AS changed,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE lands <> hand1_lands_raw) / count(*) AS percent_changed
FROM features GROUP BY source_file
""")

ZERO_LAND_KEEPS_SQL = _q("""
SELECT source_file, draft_id, match_number, candidate_hand_1
FROM features WHERE kept_7 AND hand1_lands_raw = 0
""")

DECISION_TABLE_SQL = _q(f"""
SELECT on_play, {SEAT} AS play_draw, lands,
       avg(won) FILTER (WHERE kept_7) * {K} AS winrate_if_keep,
       avg(won) FILTER (WHERE player_mulligan) * {K} AS winrate_if_mulligan,
       avg(won) FILTER (WHERE kept_7) * {K} - avg(won) FILTER (WHERE player_mulligan) * {K} AS keep_advantage
FROM features GROUP BY on_play, lands
""")

KEEP_AND_MULLIGAN_STATS_SQL = _q(f"""
SELECT c.on_play, c.lands, c.kept_games, c.kept_winrate, c.games, c.mulligans,
       c.mulligans / c.games AS mulligan_rate, s.cutoff
FROM (
    SELECT on_play, lands,
           count(*) FILTER (WHERE kept_7) AS kept_games,
           avg(won) FILTER (WHERE kept_7) * {K} AS kept_winrate,
           count(*) AS games,
           count(*) FILTER (WHERE player_mulligan) AS mulligans
    FROM features GROUP BY on_play, lands
) c
LEFT JOIN (
    SELECT on_play, avg(won) * {K} AS cutoff FROM features WHERE player_mulligan GROUP BY on_play
) s ON s.on_play = c.on_play
WHERE c.kept_games > 0
""")

DECISION_TABLE_BY_EXPANSION_SQL = _q("""
SELECT f.expansion, f.event_type, f.on_play, f.lands, count(*) AS games,
       avg(f.won) FILTER (WHERE f.kept_7) * any_value(e.k) AS winrate_if_keep,
       avg(f.won) FILTER (WHERE f.player_mulligan) * any_value(e.k) AS winrate_if_mulligan,
       avg(f.won) FILTER (WHERE f.kept_7) * any_value(e.k)
         - avg(f.won) FILTER (WHERE f.player_mulligan) * any_value(e.k) AS keep_advantage
FROM features f
JOIN (
    SELECT expansion, event_type, CASE WHEN avg(won) > 0 THEN CAST(0.5 AS DOUBLE) / avg(won) END AS k
    FROM features GROUP BY expansion, event_type
) e ON e.expansion = f.expansion AND e.event_type = f.event_type
GROUP BY f.expansion, f.event_type, f.on_play, f.lands
""")

WIN_RATE_BY_MULLIGAN_DEPTH_SQL = _q(f"""
SELECT on_play, CAST(least(num_mulligans, 3) AS INTEGER) AS mulligans, count(*) AS games,
       avg(won) * {K} AS winrate
FROM features GROUP BY 1, 2
""")

WIN_RATE_BY_KEPT_LANDS_SQL = _q(f"""
SELECT on_play, kept_lands, count(*) AS games, avg(won) * {K} AS winrate
FROM features GROUP BY 1, 2
""")
