"""The written reports keep their reading order and are replaced when written again."""

from __future__ import annotations

from replaylab.plans import mulligans
from replaylab.plans.ordered_reports import run_ordered_reports
from replaylab.plans.ordered_reports_sql import ORDERED_REPORTS_SQL
from replaylab.sources.sinks import read_report
from tests.conftest import assert_same_rows, duck_for, rows_of_spark, table_dir


def test_reports_are_written_in_reading_order(spark, tmp_path):
    root, out = table_dir("sf0.001"), str(tmp_path / "reports")
    run_ordered_reports(spark, root, out)
    lines = run_ordered_reports(spark, root, out)
    assert_same_rows(lines, duck_for(root), ORDERED_REPORTS_SQL)
    for name in ("mulligan_stats", "decision_table", "mulligan_stats_by_skill"):
        written = [(r.on_play, r.lands, r["bucket"] if "bucket" in r else 0) for r in
                   read_report(spark, out, name).collect()]
        assert written and written == sorted(written)
    assert rows_of_spark(read_report(spark, out, "mulligan_stats")) == rows_of_spark(mulligans.run_mulligan_stats(spark, root))
