"""Ingestion and catalogue jobs against their DuckDB reference SQL, plus rejection cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from replaylab.columns import INGESTED_COLUMNS
from replaylab.plans import ingest as I
from replaylab.plans import ingest_sql as S
from replaylab.sources.replays import ingest_replays
from tests.conftest import assert_same_rows, duck_for, table_dir

CASES = [
    (I.run_replay_ingest, S.REPLAY_INGEST_SQL),
    (I.run_replay_file_manifest, S.REPLAY_FILE_MANIFEST_SQL),
    (I.run_games_ingest, S.GAMES_INGEST_SQL),
    (I.run_card_catalogue_load, S.CARD_CATALOGUE_LOAD_SQL),
    (I.run_land_finder_ids, S.LAND_FINDER_IDS_SQL),
    (I.run_override_land_flags, S.OVERRIDE_LAND_FLAGS_SQL),
    (I.run_card_names_from_pages, S.CARD_NAMES_FROM_PAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    root = table_dir(folder)
    assert_same_rows(job(spark, root), duck_for(root), sql)


def test_ingest_columns(spark):
    df = I.run_replay_ingest(spark, table_dir("sf0.01"))
    assert df.columns == INGESTED_COLUMNS


def _row(**over):
    base = {
        "source_file": "f", "draft_id": "d", "match_number": "1", "game_number": "1", "on_play": "1",
        "num_mulligans": "0", "opp_num_mulligans": "0", "won": "True",
        "candidate_hand_1": "1|2.0|3", "user_turn_3_eot_user_lands_in_play": "",
    }
    base.update(over)
    return base


def test_bad_files_are_rejected_whole(spark):
    # Made-up uploads: each file breaks one rule in one row.
    rows = [
        _row(source_file="good"), _row(source_file="good", game_number="2", candidate_hand_1="n/a"),
        _row(source_file="blank_won"), _row(source_file="blank_won", won=""),
        _row(source_file="bad_token"), _row(source_file="bad_token", candidate_hand_1="1|n/a"),
        _row(source_file="no_header_col"),
    ]
    cols = sorted({k for r in rows for k in r})
    replays = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows],
                                    ", ".join(f"{c} string" for c in cols))
    full = [c for c in INGESTED_COLUMNS if c != "source_file"]
    files = spark.createDataFrame(
        [("good", full), ("blank_won", full), ("bad_token", full),
         ("no_header_col", [c for c in full if c != "won"]), ("empty", full)],
        "source_file string, header array<string>")
    result = ingest_replays(replays, files)
    manifest = {r.source_file: (r.rows, r.accepted, r.reason) for r in result.manifest.collect()}
    assert manifest == {
        "good": (2, True, None),
        "blank_won": (2, False, "bad_flag"),
        "bad_token": (2, False, "bad_card_token"),
        "no_header_col": (1, False, "missing_column"),
        "empty": (0, True, None),
    }
    accepted = result.accepted.orderBy("game_number").collect()
    assert [r.source_file for r in accepted] == ["good", "good"]
    assert accepted[0].candidate_hand_1 == [1, 2, 3]
    assert accepted[0].user_turn_3_eot_user_lands_in_play is None
    # A bad token outside game 1 does not reject the file; it reads as a null id.
    assert accepted[1].candidate_hand_1 == [None]


def test_odd_tables_ingest(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(I.run_replay_file_manifest(spark, root), duck_for(root), S.REPLAY_FILE_MANIFEST_SQL)
    assert I.run_replay_ingest(spark, root).where(F.col("source_file").isNull()).count() == 0
