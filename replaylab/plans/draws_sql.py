"""DuckDB reference SQL for the draws and late-third-land jobs (see ``common_sql``).

The third-land queries need first-hand land counts without land-finder
promotion as well, so ``RAW_BOARD_CTE`` re-derives the cohort from the raw
count.
"""

from __future__ import annotations

from replaylab.plans.common_sql import BOARD_CTE, DRAW_CTES, FEATURE_PARTS, with_ctes

K = "(SELECT k FROM scale)"

CARDS_SEEN_BY_TURN_SQL = with_ctes(*FEATURE_PARTS, DRAW_CTES, body="""
SELECT source_file, draft_id, match_number, on_play, won, CAST(turn AS INTEGER) AS turn,
       lands_seen, spells_seen, flood, flood_bin
FROM seen_binned
""")


def _third_land(promote: bool) -> str:
    count = "lands" if promote else "hand1_lands_raw"
    return f"""
cohort AS (
    SELECT *,
           CASE WHEN lands_t3 >= 3 THEN 3 WHEN lands_t4 >= 3 THEN 4 WHEN lands_t5 >= 3 THEN 5 ELSE 6 END
               AS turn_hit_land,
           lands_t3 >= 3 AS on_curve
    FROM boards
    WHERE num_mulligans = 0 AND {count} = 2
)"""


THIRD_LAND_TURN_SQL = with_ctes(*FEATURE_PARTS, BOARD_CTE, _third_land(True), body="""
SELECT source_file, draft_id, match_number, on_play, won,
       CAST(lands_t3 AS INTEGER) AS lands_t3, CAST(lands_t4 AS INTEGER) AS lands_t4,
       CAST(lands_t5 AS INTEGER) AS lands_t5, turn_hit_land, on_curve
FROM cohort
""")


def win_rate_by_third_land_turn_sql(promote: bool = True) -> str:
    return with_ctes(*FEATURE_PARTS, BOARD_CTE, _third_land(promote), body=f"""
SELECT on_play, turn_hit_land, count(*) AS games, avg(won) * {K} AS winrate
FROM cohort GROUP BY on_play, turn_hit_land
""")


def win_rate_by_on_curve_sql(promote: bool = True) -> str:
    return with_ctes(*FEATURE_PARTS, BOARD_CTE, _third_land(promote), body=f"""
SELECT on_play, on_curve, count(*) AS games, avg(won) * {K} AS winrate
FROM cohort GROUP BY on_play, on_curve
""")


WIN_RATE_BY_THIRD_LAND_TURN_SQL = win_rate_by_third_land_turn_sql(True)
WIN_RATE_BY_ON_CURVE_SQL = win_rate_by_on_curve_sql(True)

WIN_RATE_BY_LANDS_SEEN_SQL = with_ctes(*FEATURE_PARTS, DRAW_CTES, body=f"""
SELECT CAST(turn AS INTEGER) AS turn, on_play, lands_seen, count(*) AS games, avg(won) * {K} AS winrate
FROM seen_binned WHERE turn IN (3, 4, 5) GROUP BY turn, on_play, lands_seen
""")

WIN_RATE_BY_FLOOD_SQL = with_ctes(*FEATURE_PARTS, DRAW_CTES, body=f"""
SELECT CAST(g.turn AS INTEGER) AS turn, g.on_play, CAST(g.b AS INTEGER) AS flood_bin,
       (g.b - 1) / 20.0 AS bin_lo, g.b / 20.0 AS bin_hi,
       CAST(count(s.won) AS BIGINT) AS games,
       avg(s.won) * {K} AS winrate
FROM (
    SELECT t.turn, t.on_play, b.b
    FROM (SELECT DISTINCT turn, on_play FROM seen_binned WHERE turn IN (4, 6, 8)) t
    CROSS JOIN range(1, 21) b(b)
) g
LEFT JOIN seen_binned s ON s.turn = g.turn AND s.on_play = g.on_play AND s.flood_bin = g.b
GROUP BY g.turn, g.on_play, g.b
""")

DRAWS_AND_FLOOD_ANALYSIS_SQL = WIN_RATE_BY_FLOOD_SQL
MISSED_LAND_ANALYSIS_SQL = WIN_RATE_BY_THIRD_LAND_TURN_SQL

FLOOD_SUMMARY_SQL = with_ctes(*FEATURE_PARTS, DRAW_CTES, body=f"""
SELECT CAST(turn AS INTEGER) AS turn, on_play, count(*) AS games, avg(flood) AS mean_flood,
       avg(won) * {K} AS winrate,
       count(*) FILTER (WHERE 2 * lands_seen > lands_seen + spells_seen) AS flooded_games,
       avg(won) FILTER (WHERE 2 * lands_seen > lands_seen + spells_seen) * {K} AS flooded_winrate,
       count(*) FILTER (WHERE 4 * lands_seen < lands_seen + spells_seen) AS light_games,
       avg(won) FILTER (WHERE 4 * lands_seen < lands_seen + spells_seen) * {K} AS light_winrate
FROM seen_binned WHERE turn IN (4, 6, 8)
GROUP BY 1, 2
""")

FLOOD_SPREAD_SQL = with_ctes(*FEATURE_PARTS, DRAW_CTES, body="""
SELECT CAST(turn AS INTEGER) AS turn, on_play, count(*) AS games, stddev_pop(flood) AS flood_stddev
FROM seen_binned WHERE turn BETWEEN 3 AND 8
GROUP BY 1, 2
""")
