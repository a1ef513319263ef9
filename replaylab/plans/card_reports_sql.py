"""DuckDB reference SQL for the reports on single cards (see ``common_sql``)."""

from __future__ import annotations

from replaylab.plans.common_sql import BOARD_CTE, DRAW_CTES, FEATURE_PARTS, with_ctes

CARD_PERFORMANCE_SQL = with_ctes(*FEATURE_PARTS, DRAW_CTES, """
opened AS (
    SELECT DISTINCT f.rid, f.won, h.id
    FROM features f JOIN hand_cards h ON h.rid = f.rid AND h.hand = least(greatest(f.num_mulligans, 0), 6) + 1
),
drawn AS (
    SELECT DISTINCT f.rid, f.won, d.id
    FROM features f JOIN draw_cards d ON d.rid = f.rid
    WHERE NOT EXISTS (SELECT 1 FROM opened o WHERE o.rid = d.rid AND o.id = d.id)
),
o AS (SELECT id, count(*) AS n, sum(won) AS w FROM opened GROUP BY id),
d AS (SELECT id, count(*) AS n, sum(won) AS w FROM drawn GROUP BY id)
""", body="""
SELECT c.id, c.name, c.expansion,
       coalesce(o.n, 0) AS opening_games, o.w / o.n * k AS opening_winrate,
       coalesce(d.n, 0) AS drawn_games, d.w / d.n * k AS drawn_winrate,
       coalesce(o.n, 0) + coalesce(d.n, 0) AS seen_games,
       (coalesce(o.w, 0) + coalesce(d.w, 0)) / nullif(coalesce(o.n, 0) + coalesce(d.n, 0), 0) * k AS seen_winrate
FROM cards c LEFT JOIN o ON o.id = c.id LEFT JOIN d ON d.id = c.id, scale
""")

LAND_FINDER_REVIEW_SQL = with_ctes(*FEATURE_PARTS, BOARD_CTE, """
two AS (SELECT rid, won, lands_t3 >= 3 AS on_curve FROM boards WHERE num_mulligans = 0 AND hand1_lands_raw = 2),
three AS (SELECT avg(won) AS wr FROM features WHERE num_mulligans = 0 AND hand1_lands_raw = 3),
holding AS (
    SELECT DISTINCT c.name, t.rid, t.won, t.on_curve
    FROM two t JOIN hand_cards h ON h.rid = t.rid AND h.hand = 1 JOIN cards c ON c.id = h.id
    WHERE h.id NOT IN (SELECT id FROM land_ids WHERE id IS NOT NULL) AND c.name IS NOT NULL
),
per_name AS (
    SELECT name, count(*) AS hands, avg(CAST(on_curve AS INTEGER)) AS on_curve_rate, avg(won) AS wr, sum(won) AS wins
    FROM holding GROUP BY name
),
all_two AS (SELECT count(*) AS n, sum(won) AS w FROM two)
""", body="""
SELECT p.name, p.name IN (SELECT name FROM land_finders WHERE name IS NOT NULL) AS listed, p.hands, p.on_curve_rate,
       p.wr * k AS winrate, (p.wr - (a.w - p.wins) / nullif(a.n - p.hands, 0)) * k AS gain_over_two_lands,
       (p.wr - three.wr) * k AS gap_to_three_lands
FROM per_name p, all_two a, three, scale
""")
