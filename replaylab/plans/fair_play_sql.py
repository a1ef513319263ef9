"""DuckDB reference SQL for the report on whole matches (see ``common_sql``)."""

from __future__ import annotations

from replaylab.plans.common_sql import INGEST_CTES, TRUE_FLAGS, with_ctes

MATCH_WIN_RATES_SQL = with_ctes(INGEST_CTES, body=f"""
SELECT CAST(on_play AS INTEGER) AS on_play, mulligan AS player_mulligan, count(*) AS matches, avg(won1) AS game1_winrate,
       avg(CAST(wins > losses AS INTEGER)) AS match_winrate,
       avg(CAST(wins > losses AS INTEGER)) FILTER (WHERE won1 = 0) AS comeback_rate
FROM (
    SELECT count(*) AS games, count(DISTINCT game_number) AS numbers, sum(w) AS wins, sum(1 - w) AS losses,
           max(w) FILTER (WHERE game_number = 1) AS won1,
           max(CAST(on_play IN {TRUE_FLAGS} AS INTEGER)) FILTER (WHERE game_number = 1) AS on_play,
           bool_or(num_mulligans > 0) FILTER (WHERE game_number = 1) AS mulligan
    FROM (SELECT *, CAST(won IN {TRUE_FLAGS} AS INTEGER) AS w FROM (SELECT DISTINCT * FROM accepted))
    GROUP BY draft_id, match_number
)
WHERE games = numbers AND won1 IS NOT NULL AND greatest(wins, losses) >= 2 AND wins <> losses
GROUP BY on_play, mulligan
""")
