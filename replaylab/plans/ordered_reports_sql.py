"""DuckDB reference SQL for the lines of the ordered reports (see ``common_sql``)."""

from __future__ import annotations

from replaylab.plans.common_sql import FEATURE_PARTS, with_ctes
from replaylab.plans.skill_sql import SEAT, SKILL_CTES

ORDERED_REPORTS_SQL = with_ctes(*FEATURE_PARTS, SKILL_CTES, f"""
lines AS (
    SELECT DISTINCT unnest(['mulligan_stats', 'decision_table']) AS report, {SEAT} AS play_draw, lands,
           CAST(NULL AS DOUBLE) AS bucket
    FROM features
    UNION ALL
    SELECT 'mulligan_stats_by_skill', {SEAT}, lands, bucket FROM cells
)
""", body="""
SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY play_draw, lands, bucket) AS INTEGER) AS position,
       play_draw, lands, bucket
FROM lines
""")
