"""DuckDB reference SQL for the skill jobs (see ``common_sql``).

The join is written row by row, and the regression from plain sums, so the
SQL shares nothing with the count-multiplying plan of the Spark jobs.
"""

from __future__ import annotations

from replaylab.plans.common_sql import FEATURE_PARTS, with_ctes

SEAT = "CASE on_play WHEN 1 THEN 'Play' WHEN 0 THEN 'Draw' END"

SKILL_CTES = """
game1_facts AS (
    SELECT draft_id, match_number, user_game_win_rate_bucket FROM games WHERE game_number = 1
),
attached AS (
    SELECT f.source_file, f.draft_id, f.match_number, f.on_play, f.num_mulligans, f.won, f.lands,
           g.user_game_win_rate_bucket
    FROM features f JOIN game1_facts g ON g.draft_id = f.draft_id AND g.match_number = f.match_number
),
cells AS (
    SELECT user_game_win_rate_bucket AS bucket, on_play, lands, count(*) AS games,
           count(*) FILTER (WHERE num_mulligans > 0) AS mulligans,
           count(*) FILTER (WHERE num_mulligans > 0) / count(*) AS mulligan_rate
    FROM attached WHERE user_game_win_rate_bucket IS NOT NULL
    GROUP BY 1, 2, 3
),
grp AS (
    SELECT on_play, lands, count(*) AS n_points,
           sum(games * bucket) / sum(games) AS xm, sum(games * mulligan_rate) / sum(games) AS ym,
           min(mulligan_rate) = max(mulligan_rate) AS flat
    FROM cells WHERE lands BETWEEN 2 AND 5 GROUP BY on_play, lands HAVING count(*) >= 3
),
moments AS (
    SELECT g.on_play, g.lands, g.n_points, g.xm, g.ym, g.flat,
           sum(c.games * (c.bucket - g.xm) * (c.bucket - g.xm)) AS sxx,
           sum(c.games * (c.bucket - g.xm) * (c.mulligan_rate - g.ym)) AS sxy,
           sum(c.games * (c.mulligan_rate - g.ym) * (c.mulligan_rate - g.ym)) AS syy
    FROM grp g JOIN cells c ON c.on_play = g.on_play AND c.lands = g.lands
    GROUP BY ALL
),
fit AS (
    SELECT on_play, lands, CAST(n_points AS BIGINT) AS n_points, sxy / sxx AS slope,
           ym - sxy / sxx * xm AS intercept,
           CASE WHEN flat THEN 1.0 ELSE sxy * sxy / (sxx * syy) END AS r_squared,
           ym AS avg_mull_rate
    FROM moments
),
points AS (
    SELECT c.on_play, c.lands, c.bucket, c.games, c.mulligan_rate
    FROM cells c JOIN fit f ON f.on_play = c.on_play AND f.lands = c.lands
    WHERE c.bucket > 0.40 AND c.bucket < 0.75
)"""


def _q(body: str) -> str:
    return with_ctes(*FEATURE_PARTS, SKILL_CTES, body=body)


ATTACH_SKILL_SQL = _q("""
SELECT source_file, draft_id, match_number, on_play, num_mulligans, won, user_game_win_rate_bucket FROM attached
""")

SKILL_JOIN_AUDIT_SQL = _q("""
SELECT CAST((SELECT count(*) FROM features) AS BIGINT) AS replay_rows,
       CAST((SELECT count(*) FROM features f WHERE NOT EXISTS (
            SELECT 1 FROM game1_facts g WHERE g.draft_id = f.draft_id AND g.match_number = f.match_number))
            AS BIGINT) AS unmatched_rows,
       CAST((SELECT count(*) FROM features f WHERE (
            SELECT count(*) FROM game1_facts g WHERE g.draft_id = f.draft_id AND g.match_number = f.match_number)
            >= 2) AS BIGINT) AS multi_matched_rows,
       CAST((SELECT count(*) FROM attached) AS BIGINT) AS joined_rows,
       CAST((SELECT count(*) FROM attached WHERE user_game_win_rate_bucket IS NULL) AS BIGINT)
            AS null_bucket_rows
""")

MULLIGAN_STATS_BY_SKILL_SQL = _q("SELECT bucket, on_play, lands, games, mulligans, mulligan_rate FROM cells")

MULLIGAN_RATE_BY_SKILL_SEAT_SQL = _q("""
SELECT user_game_win_rate_bucket AS bucket, on_play, count(*) AS games,
       count(*) FILTER (WHERE num_mulligans > 0) / count(*) AS mulligan_rate
FROM attached WHERE user_game_win_rate_bucket IS NOT NULL GROUP BY 1, 2
""")

OBSERVED_LAND_COUNTS_SQL = _q("SELECT DISTINCT lands FROM cells WHERE lands BETWEEN 2 AND 5")

SKILL_REGRESSION_SQL = _q("SELECT on_play, lands, n_points, slope, intercept, r_squared FROM fit")

IDEAL_VS_ACTUAL_SQL = _q(f"""
SELECT on_play, {SEAT} AS play_draw, lands, avg_mull_rate, intercept + slope * 0.7 AS predicted_70,
       intercept + slope * 0.7 - avg_mull_rate AS diff_from_avg
FROM fit
""")

SKILL_SLOPES_SQL = _q("""
SELECT on_play, lands, slope, CASE WHEN avg_mull_rate <> 0 THEN slope / avg_mull_rate END AS relative_slope
FROM fit
""")

REGRESSION_SUMMARY_SQL = _q("""
SELECT on_play, avg(slope) AS mean_slope, avg(r_squared) AS mean_r_squared FROM fit GROUP BY on_play
""")

REGRESSION_POINTS_SQL = _q("""
SELECT on_play, lands, bucket, games, mulligan_rate,
       20 + 180 * (games - min(games) OVER w) / (max(games) OVER w - min(games) OVER w + 1e-8) AS size
FROM points
WINDOW w AS (PARTITION BY on_play, lands)
""")

REGRESSION_LINES_SQL = _q("""
SELECT r.on_play, r.lands, CAST(i.i AS INTEGER) AS i, r.lo + i.i * (r.hi - r.lo) / 99 AS x,
       f.intercept + f.slope * (r.lo + i.i * (r.hi - r.lo) / 99) AS y
FROM (SELECT on_play, lands, min(bucket) AS lo, max(bucket) AS hi FROM points GROUP BY on_play, lands) r
JOIN fit f ON f.on_play = r.on_play AND f.lands = r.lands
CROSS JOIN range(0, 100) i(i)
""")

SKILL_REGRESSION_ANALYSIS_SQL = _q("""
SELECT on_play, lands, n_points, slope, intercept, r_squared, avg_mull_rate,
       intercept + slope * 0.7 AS predicted_70, intercept + slope * 0.7 - avg_mull_rate AS diff_from_avg
FROM fit
""")

KEEP_ADVANTAGE_AT_EQUAL_SKILL_SQL = _q("""
SELECT on_play, lands, CAST(sum(n) AS BIGINT) AS games,
       CAST(coalesce(sum(n) FILTER (WHERE comparable), 0) AS BIGINT) AS compared_games,
       sum(n * keep_wr) FILTER (WHERE comparable) / sum(n) FILTER (WHERE comparable) AS winrate_if_keep,
       sum(n * mull_wr) FILTER (WHERE comparable) / sum(n) FILTER (WHERE comparable) AS winrate_if_mulligan,
       winrate_if_keep - winrate_if_mulligan AS keep_advantage
FROM (SELECT *, keep_wr IS NOT NULL AND mull_wr IS NOT NULL AS comparable FROM (
    SELECT on_play, lands, count(*) AS n,
           avg(won) FILTER (WHERE num_mulligans = 0) * (SELECT 0.5 / avg(won) FROM attached) AS keep_wr,
           avg(won) FILTER (WHERE num_mulligans > 0) * (SELECT 0.5 / avg(won) FROM attached) AS mull_wr
    FROM attached WHERE user_game_win_rate_bucket IS NOT NULL
    GROUP BY on_play, lands, user_game_win_rate_bucket
))
GROUP BY on_play, lands
""")
