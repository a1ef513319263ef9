"""Hands, policies and matches against plain counting in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from replaylab.columns import HAND_COLUMNS
from replaylab.operators import fair_play as P
from replaylab.plans import fair_play as J
from replaylab.plans.context import ReplayInputs
from replaylab.plans.fair_play_sql import MATCH_WIN_RATES_SQL
from tests.conftest import assert_same_rows, duck_for, rows_of_spark, table_dir


@pytest.fixture(scope="module")
def inputs(spark):
    found = ReplayInputs(spark, table_dir("sf0.001"), keep=("event_type",))
    return found, [row for row in found.accepted.collect() if row.game_number == 1]


def close(a, b):
    return len(a) == len(b) and all(x == y or isinstance(x, float) and math.isclose(x, y, abs_tol=1e-9) for x, y in zip(a, b))


def test_opening_hand_fairness(spark, inputs):
    found, games = inputs
    lands = set(found.sets.land_ids)
    counts = Counter((g.event_type, sum(c in lands for c in g.candidate_hand_1)) for g in games if g.candidate_hand_1 and len(g.candidate_hand_1) == 7)
    totals = Counter()
    for (event, _), n in counts.items():
        totals[event] += n
    rows = J.run_opening_hand_fairness(spark, found.root).collect()
    assert {(r.event_type, r.lands) for r in rows} == {(event, n) for event in totals for n in range(8)}
    for r in rows:
        fair = math.comb(17, r.lands) * math.comb(23, 7 - r.lands) / math.comb(40, 7)
        n, share = totals[r.event_type], counts[r.event_type, r.lands] / totals[r.event_type]
        assert close(r, (r.event_type, r.lands, counts[r.event_type, r.lands], share, fair, (share - fair) / math.sqrt(fair * (1 - fair) / n)))


def test_mulligan_policy(spark, inputs):
    found, games = inputs
    lands, finders = set(found.sets.land_ids), set(found.sets.finder_ids)
    offers, kept = Counter(), defaultdict(list)
    for g in games:
        last = min(max(g.num_mulligans, 0), 6)
        for i, name in enumerate(HAND_COLUMNS[:last + 1]):
            hand = g[name] or []
            n = sum(c in lands for c in hand)
            n = 3 if i == 0 and n == 2 and finders.intersection(hand) else n
            offers[g.on_play, i, n] += 1
            if i == last:
                kept[g.on_play, i, n].append(g.won)
    k = 0.5 * len(games) / sum(g.won for g in games)

    def value(seat, i):
        """What hand ``i`` is worth on average, played as well as possible."""
        hands = {key: n for key, n in offers.items() if key[:2] == (seat, i)}
        if not hands:
            return None
        later = value(seat, i + 1)
        best = [n * max(x for x in (sum(kept[key]) / len(kept[key]) * k if kept[key] else None, later) if x is not None) for key, n in hands.items()]
        return sum(best) / sum(hands.values())

    rows = {tuple(r)[:3]: tuple(r)[3:] for r in J.run_mulligan_policy(spark, found.root).collect()}
    assert rows.keys() == offers.keys()
    for key, row in rows.items():
        keep = sum(kept[key]) / len(kept[key]) * k if kept[key] else None
        gone = value(key[0], key[1] + 1)
        advice = "keep" if gone is None or keep is not None and keep >= gone - 1e-9 else "mulligan"
        assert close(row, (offers[key], len(kept[key]), keep, gone, advice))


def test_match_win_rates(spark):
    # Made-up matches: draft, match, game, seat, mulligans, result, row.
    games = [("a", 1, 1, 1, 0, 0, 1), ("a", 1, 2, 0, 0, 1, 2), ("a", 1, 3, 0, 0, 1, 3), ("a", 1, 3, 0, 0, 1, 3),  # turned around, one row twice
             ("b", 1, 1, 1, 0, 1, 4), ("b", 1, 2, 0, 0, 1, 5), ("c", 1, 1, 1, 2, 0, 6), ("c", 1, 2, 0, 0, 0, 7),
             ("d", 1, 1, 1, 0, 1, 8), ("d", 1, 2, 1, 0, 0, 9),  # undecided
             ("e", 1, 2, 1, 0, 1, 10), ("e", 1, 3, 1, 0, 1, 11),  # no first game
             ("0", 1, 1, 1, 0, 1, 12), ("0", 1, 1, 1, 0, 1, 13), ("0", 1, 2, 1, 0, 1, 14)]  # many players
    frame = spark.createDataFrame(games, "draft_id string, match_number int, game_number int, on_play int, num_mulligans int, won int, row_hash bigint")
    assert rows_of_spark(P.match_win_rates(frame)) == [(1, False, 2, 0.5, 1.0, 1.0), (1, True, 1, 0.0, 0.0, 0.0)]
    # The smaller tables have no matches of several games.
    assert_same_rows(J.run_match_win_rates(spark, table_dir("sf0.1")), duck_for(table_dir("sf0.1")), MATCH_WIN_RATES_SQL)
