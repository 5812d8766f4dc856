"""Roster comparison against a row-by-row Python model of the same rules."""

from __future__ import annotations

from collections import Counter

import os

import pandas as pd
import pytest

from nightaudit.operators import rosters as operators
from nightaudit.plans import rosters
from tests import models
from tests.compare import assert_same_rows

FIELDS = 4


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def standardized(sf001):
    lines = pd.read_parquet(f"{sf001}/roster_lines.parquet")
    syn = pd.read_parquet(f"{sf001}/room_synonyms.parquet")
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in
            lines[["row_id", "roster_id", "side", "name", "start_date", "end_date", "room_type", "price"]]
            .itertuples(index=False)]
    return models.standardize(rows, list(syn[["row_id", "canonical", "alias"]].itertuples(index=False)))


def test_standardize(spark, sf001, standardized):
    assert_same_rows(rosters.standardize_roster_lines(spark, sf001), standardized)


def _pairs(std):
    left = [r for r in std if r[3] == 1]
    right = [r for r in std if r[3] == 2]
    by_key = {}
    for r in right:
        by_key.setdefault((r[2], r[4]), []).append(r)
    return left, right, by_key


def _same(a, b):
    return a == b


def test_presence_and_counts(spark, sf001, standardized):
    left, right, _ = _pairs(standardized)
    lc = Counter((r[2], r[4]) for r in left)
    rc = Counter((r[2], r[4]) for r in right)
    want = []
    for k in set(lc) | set(rc):
        side = "both" if lc[k] and rc[k] else ("left_only" if lc[k] else "right_only")
        want.append((k[0], k[1], side, lc[k], rc[k]))
    assert_same_rows(rosters.roster_presence(spark, sf001), want)


def test_compare_and_matched(spark, sf001, standardized):
    left, right, by_key = _pairs(standardized)
    left_keys = {(r[2], r[4]) for r in left}
    rows, matched_pairs = [], Counter()
    for a in left:
        partners = by_key.get((a[2], a[4]), [])
        if not partners:
            rows.append((a[2], a[4], "left_only", *a[5:9], None, None, None, None, False))
        for b in partners:
            ok = all(_same(x, y) for x, y in zip(a[5:9], b[5:9]))
            rows.append((a[2], a[4], "both", *a[5:9], *b[5:9], ok))
            if ok:
                matched_pairs[(a[2], a[4])] += 1
    for b in right:
        if (b[2], b[4]) not in left_keys:
            rows.append((b[2], b[4], "right_only", None, None, None, None, *b[5:9], False))
    assert_same_rows(rosters.compare_guest_rosters(spark, sf001), rows)
    assert_same_rows(rosters.roster_matched_names(spark, sf001), [(k[0], k[1], n) for k, n in matched_pairs.items()])
    per = {}
    for r in rows:
        p = per.setdefault(r[0], [0, 0, 0, 0])
        if r[2] == "both":
            p[0] += 1
            p[1] += int(r[-1])
        elif r[2] == "left_only":
            p[2] += 1
        else:
            p[3] += 1
    assert_same_rows(rosters.roster_counts(spark, sf001), [(k, *v) for k, v in per.items()])


def test_field_diff(spark, sf001, standardized):
    left, right, by_key = _pairs(standardized)
    names = ("start_date", "end_date", "room_type", "price")

    def text(f, v):
        if v is None:
            return None
        if f == "price":
            return f"{v:.2f}"
        return v if f == "room_type" else v.isoformat()

    want = []
    for a in left:
        for b in by_key.get((a[2], a[4]), []):
            for i, f in enumerate(names):
                want.append((a[2], a[4], f, text(f, a[5 + i]), text(f, b[5 + i]), a[5 + i] != b[5 + i]))
    assert_same_rows(rosters.roster_field_diff(spark, sf001), want)


def test_field_mismatch_counts(spark, sf001, standardized):
    left, right, by_key = _pairs(standardized)
    names = ("start_date", "end_date", "room_type", "price")
    counts = {}
    for a in left:
        for b in by_key.get((a[2], a[4]), []):
            for i, f in enumerate(names):
                c = counts.setdefault((a[2], f), [0, 0])
                c[0] += 1
                c[1] += int(a[5 + i] != b[5 + i])
    assert_same_rows(rosters.roster_field_mismatch_counts(spark, sf001), [(k[0], k[1], *v) for k, v in counts.items()])


def test_comparison_needs_no_full_outer_join(spark, sf0001):
    compared = operators.compare(rosters.standardize_roster_lines(spark, sf0001))
    assert "FullOuter" not in compared._jdf.queryExecution().executedPlan().toString()
