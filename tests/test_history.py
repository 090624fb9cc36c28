"""The copy history: stays worked out by hand, and updates against fresh runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stowage.operators import history
from stowage.sources.schemas import REPLICAS


def rows_of(spark, listed):
    """Replica rows of (day of the month, site, block, bytes)."""
    rows = [{"snapshot_date": dt.date(2017, 2, d), "node_name": s, "block_name": b, "block_bytes": n} for d, s, b, n in listed]
    return spark.createDataFrame([tuple(r.get(f.name) for f in REPLICAS) for r in rows], REPLICAS)


def stays(df):
    return sorted((r.site, r.block_name, r.size, r.first_day.day, r.last_day.day) for r in df.collect())


def test_stays_end_with_absence_or_change_but_not_with_days_without_snapshot(spark):
    listed = [(1, "A", "x", 5), (1, "A", "x", 5), (2, "A", "x", 5), (4, "A", "x", 5), (5, "A", "x", 6), (1, "B", "x", 5), (4, "B", "x", 5)]
    assert stays(history.replica_history(rows_of(spark, listed))) == [("A", "x", 5, 1, 4), ("A", "x", 6, 5, 5), ("B", "x", 5, 1, 1), ("B", "x", 5, 4, 4)]


@pytest.mark.parametrize("new_days", [{9, 10}, {4, 5, 7}, {1, 6, 10}])
def test_update_equals_a_fresh_run(spark, scratch_dir, new_days):
    draw = random.Random(3)
    listed = [(d, s, b, draw.choice((1, 1, 1, 2))) for d in range(1, 11) for s in "AB" for b in "xyz" if draw.random() < 0.8]
    late = [r for r in listed if r[0] in new_days or r[0] == 3 and r[1] == "A"]  # day 3 is known, its rows at A are not
    old = [r for r in listed if r not in late]
    history.write_history(rows_of(spark, old), f"{scratch_dir}/old")
    history.update_history(spark, f"{scratch_dir}/old", rows_of(spark, late + old[:5]), f"{scratch_dir}/new")
    assert stays(history.read_history(spark, f"{scratch_dir}/new")) == stays(history.replica_history(rows_of(spark, listed)))
