"""Shared DuckDB reference SQL: validated uploads and per-game features.

The reference queries restate what the jobs compute in plain SQL over the
stored tables (``replays``, ``replay_files``, ``cards``, ``land_finders``,
``games``, ``card_pages`` as views). They are written the way a SQL analyst
would - tokens unnested to rows and matched to the catalogue by joins,
running totals by window sums - so they share no logic with the array
expressions of the Spark jobs. Tests compare both.
"""

from __future__ import annotations

from replaylab.columns import BOARD_COLUMNS, CARD_LIST_COLUMNS, DRAW_COLUMNS, HAND_COLUMNS, REQUIRED_COLUMNS


def _list(names: list[str]) -> str:
    return "[" + ", ".join(names) + "]"


def _text_list(names: list[str]) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


VALID_FLAGS = "('1', '0', 'True', 'False')"
TRUE_FLAGS = "('1', 'True')"

# Manifest and accepted rows of the uploads.
INGEST_CTES = f"""
file_stats AS (
    SELECT source_file,
           count(*) AS n_rows,
           count(*) FILTER (WHERE game_number = 1) AS n_game1,
           bool_or(on_play IS NULL OR on_play NOT IN {VALID_FLAGS}
                   OR won IS NULL OR won NOT IN {VALID_FLAGS}) AS bad_flag
    FROM replays
    GROUP BY source_file
),
game1_cells AS (
    SELECT source_file, unnest({_list(CARD_LIST_COLUMNS)}) AS cell
    FROM replays
    WHERE game_number = 1
),
game1_tokens AS (
    SELECT source_file, unnest(string_split(cell, '|')) AS tok
    FROM game1_cells
    WHERE cell <> ''
),
bad_token_files AS (
    SELECT DISTINCT source_file
    FROM game1_tokens
    WHERE NOT regexp_full_match(tok, '[0-9]+([.][0-9]*)?')
),
manifest AS (
    SELECT f.source_file,
           CAST(coalesce(s.n_rows, 0) AS BIGINT) AS rows,
           CAST(coalesce(s.n_game1, 0) AS BIGINT) AS game1_rows,
           CASE
               WHEN len(list_filter({_text_list(REQUIRED_COLUMNS)},
                                    lambda c: NOT list_contains(f.header, c))) > 0 THEN 'missing_column'
               WHEN coalesce(s.bad_flag, false) THEN 'bad_flag'
               WHEN b.source_file IS NOT NULL THEN 'bad_card_token'
           END AS reason
    FROM replay_files f
    LEFT JOIN file_stats s ON s.source_file = f.source_file
    LEFT JOIN bad_token_files b ON b.source_file = f.source_file
),
accepted AS (
    SELECT r.*
    FROM replays r
    JOIN manifest m ON m.source_file = r.source_file AND m.reason IS NULL
)"""

# Game-1 rows with a row id, so that repeated rows stay apart.
GAME1_CTE = f"""
g1 AS (
    SELECT row_number() OVER () AS rid,
           source_file, draft_id, match_number, num_mulligans, opp_num_mulligans,
           CASE WHEN on_play IN {TRUE_FLAGS} THEN 1 ELSE 0 END AS on_play,
           CASE WHEN won IN {TRUE_FLAGS} THEN 1 ELSE 0 END AS won,
           expansion, event_type,
           {", ".join(CARD_LIST_COLUMNS)}
    FROM accepted
    WHERE game_number = 1
)"""

# Land and land-finder ids, and per-hand land counts by unnest and join.
HAND_CTES = f"""
land_ids AS (
    SELECT DISTINCT id FROM cards WHERE types LIKE '%Land%'
),
finder_ids AS (
    SELECT DISTINCT c.id FROM cards c JOIN land_finders f ON c.name = f.name
),
hand_cells AS (
    SELECT rid, unnest(range(1, 8)) AS hand, unnest({_list(HAND_COLUMNS)}) AS cell
    FROM g1
),
hand_cards AS (
    SELECT rid, hand, CAST(split_part(tok, '.', 1) AS BIGINT) AS id
    FROM (SELECT rid, hand, unnest(string_split(cell, '|')) AS tok FROM hand_cells WHERE cell <> '')
),
hand_lands AS (
    SELECT h.rid, h.hand, count(l.id) AS lands, bool_or(f.id IS NOT NULL) AS finder
    FROM hand_cards h
    LEFT JOIN land_ids l ON l.id = h.id
    LEFT JOIN finder_ids f ON f.id = h.id
    GROUP BY h.rid, h.hand
),
features AS (
    SELECT g.*,
           CAST(coalesce(h1.lands, 0) AS INTEGER) AS hand1_lands_raw,
           coalesce(h1.finder, false) AS has_finder,
           CAST(CASE WHEN coalesce(h1.lands, 0) = 2 AND coalesce(h1.finder, false) THEN 3
                     ELSE coalesce(h1.lands, 0) END AS INTEGER) AS lands,
           CAST(coalesce(hk.lands, 0) AS INTEGER) AS kept_lands,
           g.num_mulligans = 0 AS kept_7,
           g.num_mulligans > 0 AS player_mulligan,
           g.opp_num_mulligans > 0 AS opp_mulligan
    FROM g1 g
    LEFT JOIN hand_lands h1 ON h1.rid = g.rid AND h1.hand = 1
    LEFT JOIN hand_lands hk ON hk.rid = g.rid AND hk.hand = least(greatest(g.num_mulligans, 0), 6) + 1
),
scale AS (
    SELECT CASE WHEN avg(won) > 0 THEN 0.5 / avg(won) END AS k FROM features
)"""

# Cards drawn per game and turn, and the running totals.
DRAW_CTES = f"""
draw_cells AS (
    SELECT rid, unnest(range(1, 9)) AS turn, unnest({_list(DRAW_COLUMNS)}) AS cell
    FROM g1
),
draw_cards AS (
    SELECT rid, turn, CAST(split_part(tok, '.', 1) AS BIGINT) AS id
    FROM (SELECT rid, turn, unnest(string_split(cell, '|')) AS tok FROM draw_cells WHERE cell <> '')
),
draw_counts AS (
    SELECT d.rid, d.turn, count(l.id) AS lands, count(*) - count(l.id) AS spells
    FROM draw_cards d LEFT JOIN land_ids l ON l.id = d.id
    GROUP BY d.rid, d.turn
),
turn_grid AS (
    SELECT rid, unnest(range(1, 9)) AS turn FROM g1
),
seen AS (
    SELECT f.source_file, f.draft_id, f.match_number, f.on_play, f.won, t.turn,
           CAST(f.kept_lands + sum(coalesce(c.lands, 0)) OVER w AS INTEGER) AS lands_seen,
           CAST(7 - f.kept_lands + sum(coalesce(c.spells, 0)) OVER w AS INTEGER) AS spells_seen
    FROM turn_grid t
    JOIN features f ON f.rid = t.rid
    LEFT JOIN draw_counts c ON c.rid = t.rid AND c.turn = t.turn
    WINDOW w AS (PARTITION BY t.rid ORDER BY t.turn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
seen_binned AS (
    SELECT *,
           lands_seen / (lands_seen + spells_seen) AS flood,
           CAST(greatest(1, (20 * lands_seen + lands_seen + spells_seen - 1) // (lands_seen + spells_seen))
                AS INTEGER) AS flood_bin
    FROM seen
)"""


def board_count(column: str) -> str:
    """Token count of a lands-in-play list; null or empty is 0."""
    return f"CASE WHEN {column} IS NULL OR {column} = '' THEN 0 ELSE len(string_split({column}, '|')) END"


BOARD_CTE = f"""
boards AS (
    SELECT f.*,
           {board_count(BOARD_COLUMNS[0])} AS lands_t3,
           {board_count(BOARD_COLUMNS[1])} AS lands_t4,
           {board_count(BOARD_COLUMNS[2])} AS lands_t5
    FROM features f
)"""


def with_ctes(*parts: str, body: str) -> str:
    """Join CTE groups into one ``WITH`` query ending in ``body``."""
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n" + body.strip() + "\n"


FEATURE_PARTS = (INGEST_CTES, GAME1_CTE, HAND_CTES)
