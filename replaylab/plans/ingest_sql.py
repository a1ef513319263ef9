"""DuckDB reference SQL for the ingestion and catalogue jobs (see ``common_sql``)."""

from __future__ import annotations

from replaylab.columns import CARD_LIST_COLUMNS, REQUIRED_COLUMNS
from replaylab.plans.common_sql import INGEST_CTES, TRUE_FLAGS, with_ctes


def _ids(column: str) -> str:
    return (f"CASE WHEN {column} IS NULL OR {column} = '' THEN NULL ELSE "
            f"list_transform(string_split({column}, '|'), lambda t: CAST(split_part(t, '.', 1) AS BIGINT)) END"
            f" AS {column}")


REPLAY_INGEST_SQL = with_ctes(INGEST_CTES, body=f"""
SELECT source_file, draft_id, CAST(match_number AS INTEGER) AS match_number,
       CAST(game_number AS INTEGER) AS game_number,
       CASE WHEN on_play IN {TRUE_FLAGS} THEN 1 ELSE 0 END AS on_play,
       CAST(num_mulligans AS INTEGER) AS num_mulligans, CAST(opp_num_mulligans AS INTEGER) AS opp_num_mulligans,
       CASE WHEN won IN {TRUE_FLAGS} THEN 1 ELSE 0 END AS won,
       {", ".join(_ids(c) for c in CARD_LIST_COLUMNS)}
FROM accepted
""")

REPLAY_FILE_MANIFEST_SQL = with_ctes(INGEST_CTES, body="""
SELECT source_file, rows, game1_rows, reason IS NULL AS accepted, reason FROM manifest
""")

GAMES_INGEST_SQL = """
SELECT draft_id, CAST(match_number AS INTEGER) AS match_number, CAST(game_number AS INTEGER) AS game_number,
       CAST(user_game_win_rate_bucket AS DOUBLE) AS user_game_win_rate_bucket
FROM games
"""

CARD_CATALOGUE_LOAD_SQL = """
SELECT CAST(id AS BIGINT) AS id, name, types, coalesce(strpos(types, 'Land') > 0, false) AS is_land FROM cards
"""

LAND_FINDER_IDS_SQL = """
SELECT CAST(id AS BIGINT) AS id, name FROM cards
WHERE name IN (SELECT name FROM land_finders WHERE name IS NOT NULL)
"""

OVERRIDE_LAND_FLAGS_SQL = """
SELECT CAST(id AS BIGINT) AS id,
       coalesce(strpos(types, 'Land') > 0, false)
         OR name IN (SELECT name FROM land_finders WHERE name IS NOT NULL) AS is_land
FROM cards
"""

CARD_NAMES_FROM_PAGES_SQL = """
SELECT CAST(page_id AS BIGINT) AS page_id, CAST(pos AS INTEGER) AS position,
       CAST(card.id AS BIGINT) AS id, card.name AS name, card.types AS types
FROM (SELECT page_id, unnest(data) AS card, unnest(range(1, len(data) + 1)) AS pos
      FROM card_pages WHERE data IS NOT NULL AND len(data) > 0)
"""

# Column names of the validated replay table, for schema checks.
REPLAY_INGEST_COLUMNS = ["source_file"] + REQUIRED_COLUMNS
