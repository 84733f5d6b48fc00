"""Stored histories: any order of landings, repeats and stops give the same spans and episodes."""

import datetime as dt
import itertools

import pytest

from qualitygate.operators.version_history import VersionHistory, defect_episodes, record_versions
from qualitygate.spec import RuleSet

FIELDS = ["id", "name"]
DAYS = [dt.date(2026, 1, d) for d in range(1, 8)]
# (id, name, day, file, line): made-up lines; day 5's file lands late and splits a span.
LINES = [
    ("a", "Ann", 0, "f1", 2), ("a", "Ann", 1, "f2", 2), ("a", "Anna", 3, "f3", 2), ("a", "Ann", 5, "f5", 2), ("a", "Anna", 6, "f6", 2),
    ("b", None, 0, "f1", 3), ("b", None, 1, "f2", 3), ("b", " ", 3, "f3", 3), ("b", "Bo", 5, "f5", 3), ("b", None, 6, "f6", 3),
    ("c", "x", 0, "f1", 4), ("c", "y", 0, "f1", 5), (None, "n", 0, "f1", 6), ("0", "z", 0, "f1", 7),
]


@pytest.fixture(scope="module")
def lines(spark):
    landed = dt.datetime(2026, 2, 1)
    rows = [(i, n, DAYS[d], f, l, landed) for i, n, d, f, l in LINES]
    return spark.createDataFrame(rows, "id string, name string, extract_date date, src_file string, line_no int, landed_at timestamp")


def _versions():
    """Plain version of the spans."""
    found = set()
    for key in "abc":
        states = {d: n for i, n, d, _, _ in sorted(LINES, key=lambda r: (r[2], r[3], r[4])) if i == key}
        spans = [next(group) for _, group in itertools.groupby(sorted(states.items()), key=lambda s: s[1])]
        ends = [DAYS[d] for d, _ in spans[1:]] + [None]
        found |= {(key, name, DAYS[d], end) for (d, name), end in zip(spans, ends)}
    return found


@pytest.mark.parametrize("order", [["f1", "f2", "f3", "f5", "f6"], ["f6", "f2", "f5", "f1", "f3"]])
def test_landings_in_any_order_and_twice(spark, lines, tmp_path, order):
    history = VersionHistory(spark, str(tmp_path / "h"), FIELDS, not_keys=["0"])
    assert history.read().count() == 0
    for file in [*order, order[1]]:
        history.apply(lines.where(lines.src_file == file))
    found = [tuple(r) for r in history.read().collect()]
    assert len(found) == len(set(found)) and set(found) == _versions()
    episodes = defect_episodes(history.states(), RuleSet.uniform("t", FIELDS)).collect()
    assert {tuple(r) for r in episodes} == {("b", "name", DAYS[0], DAYS[5], 3), ("b", "name", DAYS[6], None, 1)}


def test_a_stop_between_states_and_versions(spark, lines, tmp_path, monkeypatch):
    history = VersionHistory(spark, str(tmp_path / "h"), FIELDS, not_keys=["0"])
    history.apply(lines.where("src_file = 'f1'"))
    with monkeypatch.context() as m:
        m.setattr(VersionHistory, "refresh", lambda self: None)
        history.apply(lines.where("src_file IN ('f2', 'f3')"))
    history.apply(lines.where("src_file IN ('f5', 'f6')"))
    assert {tuple(r) for r in history.read().collect()} == _versions()


def test_stored_states_are_shuffled_once_for_their_versions(spark, lines, tmp_path):
    history = VersionHistory(spark, str(tmp_path / "h"), FIELDS, not_keys=["0"])
    history.apply(lines)
    plan = record_versions(history.states(), FIELDS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
