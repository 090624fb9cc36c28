"""Plans for deleting and adding block copies keep their laws on small random tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stowage.functions.sites import NON_DISK_SUFFIXES
from stowage.operators import placement
from stowage.operators.ranking import running_total

DAY = dt.date(2017, 2, 28)


def random_copies(draw, sites, blocks, name=""):
    """(site, block, size) with few sites, so that many plans have to give way to each other."""
    out = []
    for b in range(blocks):
        size = draw.choice([0, 1, 1, 2, 3, 5, 8, 40])
        for s in draw.sample(sites, min(len(sites), draw.choice([1, 1, 2, 2, 3]))):
            out.append((s, f"{name}block{b}", size))
    return out


def test_cleanup_keeps_its_laws(spark):
    draw = random.Random(8)
    copies, capacity = [], {}
    for case in range(60):  # separate sites and blocks: sixty tables in one
        sites = [f"T2_{case}_{i}{draw.choice(['', '', '', '_Disk', '_MSS'])}" for i in range(draw.randrange(1, 6))]
        copies += random_copies(draw, sites, draw.randrange(1, 14), f"{case}-")
        capacity |= {s: draw.choice([0, 0, 5, 20, 60]) for s in sites if draw.random() < 0.85 and not s.endswith("_MSS")}
    plan = placement.disk_cleanup(
        spark.createDataFrame(copies, "site string, block_name string, size long"), spark.createDataFrame(list(capacity.items()), "site string, capacity long")
    ).collect()
    gone = {(r["site"], r["block_name"]) for r in plan}
    assert len(gone) == len(plan) and {tuple(r) for r in plan} <= set(copies)

    disk = [c for c in copies if not c[0].endswith(NON_DISK_SUFFIXES)]
    used, left, holders = defaultdict(int), defaultdict(int), defaultdict(set)
    for site, block, size in disk:
        used[site] += size
        if (site, block) not in gone:
            left[site] += size
            holders[block].add(site)
    over = {s for s in used if s in capacity and used[s] > capacity[s]}
    assert {s for s, _ in gone} <= over
    assert all(holders[block] for _, block, _ in disk)
    for site, block, size in disk:
        if (site, block) in gone:
            assert left[site] + size > capacity[site], "deleted needlessly"
        elif site in over and left[site] > capacity[site]:
            assert holders[block] == {site}, "could still go"
    assert gone and any(left[s] > capacity[s] for s in over)


@pytest.mark.parametrize("seed", range(5))
def test_second_copies_keep_their_laws(spark, seed):
    draw = random.Random(seed)
    sites = [f"T1_{i}{end}" for i, end in enumerate(["", "", "", "_Disk", "_MSS", "_Buffer"])]
    copies = random_copies(draw, sites, 60)
    held = defaultdict(int)
    for site, _, size in copies:
        held[site] += size
    capacity = {s: held[s] + draw.choice([-3, 0, 4, 30, 60, 300][: 3 + seed]) for s in sites[:4]} | {"T3_new": draw.choice([0, 9, 50])}
    plan = placement.second_copies(
        spark.createDataFrame(copies, "site string, block_name string, size long"), spark.createDataFrame(list(capacity.items()), "site string, capacity long")
    ).collect()
    holders = defaultdict(list)
    for site, block, size in copies:
        holders[block].append((site, size))
    sole = {block: at[0] for block, at in holders.items() if len(at) == 1}
    room = {s: capacity[s] - held[s] for s in capacity}
    for r in plan:
        assert (r["from_site"], r["size"]) == sole[r["block_name"]] and r["to_site"] != r["from_site"]
        room[r["to_site"]] -= r["size"]
    assert len({r["block_name"] for r in plan}) == len(plan)
    assert all(room[s] >= 0 for s in {r["to_site"] for r in plan})
    for block in sole.keys() - {r["block_name"] for r in plan}:
        site, size = sole[block]
        assert all(size > room[s] for s in room if s != site), "would have fitted"


def test_empty_tables_need_no_plan(spark):
    copies = spark.createDataFrame([], "site string, block_name string, size long")
    capacity = spark.createDataFrame([("T1_A", 5)], "site string, capacity long")
    for table in (capacity, capacity.limit(0)):
        assert placement.disk_cleanup(copies, table).count() == placement.second_copies(copies, table).count() == 0


def test_capacity_is_the_latest_declared(spark):
    rows = [("T1_A", 5, dt.date(2017, 1, 1)), ("T1_A", 7, DAY), ("T1_A", 9, dt.date(2017, 3, 1)), ("T1_B", 1, dt.date(2018, 1, 1)), ("T1_C_MSS", 3, DAY)]
    table = spark.createDataFrame(rows, "site string, disk_capacity long, applies_from date")
    assert list(map(tuple, placement.disk_capacity(table, DAY).collect())) == [("T1_A", 7)]


def test_running_totals_equal_sums_over_earlier_rows(spark):
    draw = random.Random(1)
    rows = [("hot" if draw.random() < 0.7 else f"g{draw.randrange(3)}", i, draw.randrange(9)) for i in range(400)]
    found = running_total(spark.createDataFrame(rows, "g string, i int, n long").repartition(5), "g", [F.desc("n"), F.asc("i")], "n").collect()
    sizes = defaultdict(int)
    for g, i, n in sorted(rows, key=lambda r: (-r[2], r[1])):
        assert (g, i, n, sizes[g]) in {tuple(r) for r in found if r["i"] == i}
        sizes[g] += n
