"""Jobs that don't look up cards run in a folder without card tables."""

from __future__ import annotations

import os

import pytest

from replaylab.plans import mulligans, skill
from tests.conftest import table_dir

JOBS = [mulligans.run_mulligan_win_rate_by_seat, mulligans.run_mulligan_rate_by_seat, mulligans.run_opponent_mulligan_rate_by_seat,
        mulligans.run_mulligan_matchup, mulligans.run_opponent_mulligan_response, mulligans.run_player_mulligan_response,
        skill.run_attach_skill, skill.run_skill_join_audit]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_card_tables_are_needed(spark, tmp_path, job):
    for name in ("replays", "replay_files", "games"):
        os.symlink(os.path.join(table_dir("sf0.001"), f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).count() > 0
