"""Tables stored for joining: same rows, no shuffle, hot keys split."""

from __future__ import annotations

from replaylab.plans import skill
from replaylab.plans.skill_sql import ATTACH_SKILL_SQL
from tests.conftest import assert_same_rows, duck_for, table_dir


def test_stored_skill_tables_join_without_a_shuffle(spark, tmp_path):
    root, names = table_dir("sf0.01"), ("test_first_games", "test_player_facts")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        skill.store_skill_tables(spark, root, names, str(tmp_path / "out"), buckets=128)
        joined = skill.attach_stored_skill(spark, names)
        plan = spark.sql(f"EXPLAIN SELECT * FROM {names[0]} JOIN {names[1]} USING (draft_id, match_number, part)").first()[0]
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert_same_rows(joined, duck_for(root), ATTACH_SKILL_SQL)
        # The placeholder id of broken clients holds a tenth of all games.
        parts = spark.table(names[0]).where("draft_id = repeat('0', 32)").groupBy("match_number").agg({"part": "max"}).collect()
        assert max(row[1] for row in parts) > 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
