"""What the studies write: accepted rows once, and reports that can be replaced safely."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replaylab.plans import draws, mulligans, skill
from replaylab.plans import mulligans_sql as S
from replaylab.plans.ingest_sql import REPLAY_FILE_MANIFEST_SQL, REPLAY_INGEST_SQL
from replaylab.sources import sinks
from tests.conftest import assert_same_rows, duck_for, table_dir

STUDIES = [mulligans.run_mulligan_analysis, draws.run_draws_and_flood_analysis, draws.run_missed_land_analysis,
           skill.run_skill_regression_analysis]


@pytest.mark.parametrize("study", STUDIES, ids=lambda study: study.__name__)
def test_studies_read_the_uploads_twice_and_write_the_accepted_rows(spark, tmp_path, monkeypatch, study):
    root, out, reads = table_dir("sf0.001"), str(tmp_path / "out"), []
    write = sinks.write_table

    def noting(df, path, fmt="parquet"):
        reads.append(sum(file.endswith("replays.parquet") for file in df.inputFiles()))
        write(df, path, fmt)

    monkeypatch.setattr(sinks, "write_table", noting)
    study(spark, root, out)
    assert sum(reads) == 2
    rows = spark.read.parquet(f"{out}/replays").drop("hand1_text")
    assert_same_rows(rows, duck_for(root), REPLAY_INGEST_SQL)
    assert_same_rows(spark.read.parquet(f"{out}/replay_file_manifest"), duck_for(root), REPLAY_FILE_MANIFEST_SQL)


def test_exported_reports_are_those_of_the_single_jobs(spark, tmp_path):
    root, out = table_dir("sf0.001"), str(tmp_path)
    statements = {
        "mulligan_stats": S.MULLIGAN_STATS_SQL, "decision_table": S.DECISION_TABLE_SQL,
        "keep_and_mulligan_stats": S.KEEP_AND_MULLIGAN_STATS_SQL, "mulligan_matchup": S.MULLIGAN_MATCHUP_SQL,
        "opponent_mulligan_response": S.OPPONENT_MULLIGAN_RESPONSE_SQL, "player_mulligan_response": S.PLAYER_MULLIGAN_RESPONSE_SQL,
        "promotion_audit": S.PROMOTION_AUDIT_SQL, "zero_land_keeps": S.ZERO_LAND_KEEPS_SQL}
    listed = {row.report: row["rows"] for row in mulligans.run_report_export(spark, root, out).collect()}
    assert listed.keys() == statements.keys() | {"hand_quality_wide"}
    for name, sql in statements.items():
        report = sinks.read_report(spark, out, name)
        assert_same_rows(report, duck_for(root), sql)
        assert report.count() == listed[name]
    wide = mulligans.run_hand_quality_wide(spark, root)
    assert sinks.read_report(spark, out, "hand_quality_wide").exceptAll(wide).isEmpty()


def test_a_failed_write_leaves_the_earlier_reports(spark, tmp_path):
    out = str(tmp_path)

    def reports(n, broken=False):
        good = spark.range(n)
        return {"first": good, "second": good.select(F.raise_error(F.lit("broken")).alias("id")) if broken else good}

    sinks.replace_reports(spark, reports(3), out)
    with pytest.raises(Exception, match="broken"):
        sinks.replace_reports(spark, reports(4, broken=True), out)
    assert [sinks.read_report(spark, out, name).count() for name in ("first", "second")] == [3, 3]
    assert sorted(map(tuple, sinks.replace_reports(spark, reports(5), out).collect())) == [("first", 5), ("second", 5)]
    assert [sinks.read_report(spark, out, name).count() for name in ("first", "second")] == [5, 5]
    with pytest.raises(ValueError, match="no report third"):
        sinks.read_report(spark, out, "third")
