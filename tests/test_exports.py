"""Loading CSV and JSON files that differ in columns, order and spelling."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from replaylab.columns import REQUIRED_COLUMNS
from replaylab.plans.ingest import run_land_finder_ids, run_replay_file_manifest
from replaylab.plans.mulligans import run_decision_table
from replaylab.sources import exports
from replaylab.sources.tables import Tables

ODD_TEXT = ' A, "b"\r\nc\\ \t| é '


def write(path, header, *rows):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out).writerows([header, *rows])


@pytest.fixture
def loaded(spark, tmp_path, request):
    """Exports made up for this test, loaded in a session whose time zone has summer time."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    replays = tmp_path / "replays"
    write(replays / "replay_data_public.AAA.Ranked.0.csv", ["draft_id", "rank", "won", "build_index", "draft_time", "more"],
          ["d1", ODD_TEXT, "True", "3.0", "2024-10-27 01:30:00.123456", "x"], ["d2", "", "", "n/a", "2024-10-27 02:30:00", ""])
    write(replays / "replay_data_public.BBB.Ranked.0.csv", ["more", "won", "draft_time", "draft_id"],
          ["", " 1", "2024-06-01T12:00:00+02:00", "d3"], ["", "0", "2024-06-01", "d4"], ["", "0", "2024-06-01", "d4"])
    write(replays / "replay_data_public.CCC.Cube 1+%.csv", ["won", "draft_id"])
    (replays / "empty.csv").touch()
    (replays / "notes.txt").write_text("no export")
    with gzip.open(tmp_path / "packed.csv.gz", "wt") as out:
        out.write("won,match_number,game_number,draft_id,user_game_win_rate_bucket,game_time\nTrue,1,1,d1,0.56,2024-01-01 00:00:00\n")
    exports.load_exports(spark, str(replays), str(tmp_path / "packed.csv.gz"), str(tmp_path / "out"))
    yield Tables(spark, str(tmp_path / "out"))
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("loaded", ["UTC", "Europe/Berlin"], indirect=True)
def test_cells_are_found_by_name(loaded):
    assert loaded.replays.columns == ["source_file", *exports.REPLAY_CELLS]
    time = "CAST(unix_micros(draft_time) AS bigint) AS micros"
    rows = sorted(map(tuple, loaded.replays.selectExpr("draft_id", "rank", "won", "build_index", time, "on_play", "source_file").collect()))

    def micros(*parts):
        return int(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000

    first, second = "replay_data_public.AAA.Ranked.0.csv", "replay_data_public.BBB.Ranked.0.csv"
    assert rows == [
        ("d1", ODD_TEXT, "True", 3, micros(2024, 10, 27, 1, 30) + 123456, None, first),
        ("d2", None, None, None, micros(2024, 10, 27, 2, 30), None, first),
        ("d3", None, " 1", None, micros(2024, 6, 1, 10), None, second),
        ("d4", None, "0", None, micros(2024, 6, 1), None, second),
        ("d4", None, "0", None, micros(2024, 6, 1), None, second)]
    files = {row.source_file: (row.expansion, row.event_type, row.header) for row in loaded.replay_files.collect()}
    assert files == {
        first: ("AAA", "Ranked", ["draft_id", "rank", "won", "build_index", "draft_time", "more"]),
        second: ("BBB", "Ranked", ["more", "won", "draft_time", "draft_id"]),
        "replay_data_public.CCC.Cube 1+%.csv": ("CCC", "Cube 1+%", ["won", "draft_id"])}
    (game,) = loaded.games.collect()
    assert (game.draft_id, game.match_number, game.won, game.user_game_win_rate_bucket, game.rank) == ("d1", 1, 1, 0.56, None)


def test_studies_run_on_loaded_files(spark, tmp_path):
    hand = "1|1|2|2|2|2|2"
    values = {"draft_id": "d", "match_number": 1, "game_number": 1, "on_play": "True", "num_mulligans": 0, "opp_num_mulligans": 0,
              "won": "1", "candidate_hand_1": hand}
    names = list(reversed(REQUIRED_COLUMNS))
    write(tmp_path / "replays" / "x.AAA.Ranked.csv", names, [values.get(name, "") for name in names])
    write(tmp_path / "replays" / "x.AAA.Other.csv", names[1:], [values.get(name, "") for name in names[1:]])
    write(tmp_path / "games.csv", ["draft_id"])
    write(tmp_path / "cards.csv", ["types", "id", "name"], ["Basic Land", 1, "Isle"], ["Elf", 2, 'Tom, "Digger"'], ["Elf", 3, " Tom"])
    (tmp_path / "lands.csv").write_text('name,\r\n"Tom, ""Digger""",\r\n,\r\n" Tom",\r\n')
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "1.json").write_text(json.dumps({"page_id": 1, "data": [{"name": "Isle"}, {}]}, indent=1))
    (tmp_path / "pages" / "2.json").write_text('{\n"page_id": 2,\n"next_page": "3"}')
    out = str(tmp_path)
    exports.load_exports(spark, f"{out}/replays", f"{out}/games.csv", out)
    exports.load_card_files(spark, f"{out}/cards.csv", f"{out}/lands.csv", f"{out}/pages", out)
    manifest = {row.source_file: (row.rows, row.reason) for row in run_replay_file_manifest(spark, out).collect()}
    assert manifest == {"x.AAA.Ranked.csv": (1, None), "x.AAA.Other.csv": (1, "missing_column")}
    assert sorted(map(tuple, run_land_finder_ids(spark, out).collect())) == [(2, 'Tom, "Digger"'), (3, " Tom")]
    # Two lands and a finder count as three.
    assert [tuple(row) for row in run_decision_table(spark, out).collect()] == [(1, "Play", 3, 0.5, None, None)]
    pages = {row.page_id: row.data for row in Tables(spark, out).card_pages.collect()}
    assert pages[2] is None and [card.name for card in pages[1]] == ["Isle", None]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_several_tasks_share_a_large_file(spark, tmp_path, line_end):
    """Texts made up for this test; one file has line breaks in its cells, one a line of blanks."""
    def write_quoted(name, *rows):
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as out:
            csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=line_end).writerows([["rank", "draft_id"], *rows])

    large = [(f'"{i}", x', f"d{i}") for i in range(2000)]
    write_quoted("large.csv", *large)
    write_quoted("broken.csv", ("a\nb", "e"), ("", "f\n"))
    (tmp_path / "blank.csv").write_text("draft_id\n  \ng\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = exports.read_by_header(
            spark, str(tmp_path), exports.csv_headers(spark, str(tmp_path)), {"draft_id": "string", "rank": "string"})
        found = rows.select("source_file", "rank", "draft_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((row["rank"], row.draft_id) for row in found if row.source_file == "large.csv") == sorted(large)
    assert len({row.task for row in found if row.source_file == "large.csv"}) > 1
    assert sorted((row["rank"] or "", row.draft_id) for row in found if row.source_file != "large.csv") == [
        ("", "  "), ("", "f\n"), ("", "g"), ("a\nb", "e")]
