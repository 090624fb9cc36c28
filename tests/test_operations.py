"""Intake, deletion lists, forecasts, event sizes and archive gaps on small rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from stowage.operators import forecast, intake, storage
from stowage.plans import queries
from stowage.sources.schemas import REPLICAS
from tests.compare import duck_rows

DAYS = [dt.date(2017, 2, n) for n in range(21, 29)]


def raw_row(day, site, block, dataset="/p/c/t", size=1, made=0.0):
    return (day, site, dataset, block, 1, size, "y", None, made, None)


def taken(spark, folder):
    return {t: sorted(map(repr, intake.read_intake(spark, folder, t).collect())) for t in ("clean", "quarantine")}


@pytest.mark.parametrize("seed", [1, 2])
def test_deliveries_in_any_order_give_the_same_tables(spark, scratch_dir, seed):
    draw = random.Random(seed)
    rows = [
        raw_row(draw.choice(DAYS[:4]), f"T{draw.randrange(3)}", f"b{draw.randrange(6)}", draw.choice(["/p/c/t", "/p/c", None, "/p//", "p/c/t"]), draw.randrange(3), draw.choice([0.0, None, 4e9]))
        for _ in range(60)
    ]
    whole = intake.take_in(spark.createDataFrame(rows, REPLICAS), f"{scratch_dir}/whole")
    draw.shuffle(rows)
    for part in (rows[:20], rows[15:45], rows[40:], rows[:5]):
        intake.take_in(spark.createDataFrame(part, REPLICAS), f"{scratch_dir}/parts")
    assert taken(spark, f"{scratch_dir}/parts") == taken(spark, whole)
    copies = [r for t in ("clean", "quarantine") for r in intake.read_intake(spark, whole, t).collect()]
    assert sorted((r.snapshot_date, r.node_name, r.block_name) for r in copies) == sorted({(r[0], r[1], r[3]) for r in rows})


def test_a_copy_leaves_quarantine_when_a_better_row_arrives(spark, scratch_dir):
    midnight = 86400.0 * (DAYS[0] - dt.date(1969, 12, 31)).days  # the end of the first day
    for rows in ([raw_row(DAYS[0], "T1", "a", None), raw_row(DAYS[0], "T1", "b", made=midnight - 0.5)], [raw_row(DAYS[0], "T1", "a")]):
        intake.take_in(spark.createDataFrame(rows, REPLICAS), scratch_dir + "/t")
    assert [len(rows) for rows in taken(spark, scratch_dir + "/t").values()] == [2, 0]
    intake.take_in(spark.createDataFrame([raw_row(DAYS[1], "T1", "c", made=midnight + 86400), raw_row(DAYS[1], "T1", "d", "/p/c", made=9e9)], REPLICAS), scratch_dir + "/t")
    assert sorted((r.block_name, r.fault) for r in intake.read_intake(spark, scratch_dir + "/t", "quarantine").collect()) == [("c", "time"), ("d", "name")]
    intake.take_in(spark.createDataFrame([], REPLICAS), scratch_dir + "/t")
    assert [len(rows) for rows in taken(spark, scratch_dir + "/t").values()] == [2, 2]


def test_a_rerun_leaves_no_deletion_list_of_an_earlier_run(spark, sf001, scratch_dir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        first = {r.site for r in queries.withdrawn_copies(spark, sf001, out=scratch_dir).collect()}
        assert first and {f"list={s}" for s in first} == {f for f in os.listdir(scratch_dir) if f.startswith("list=")}
        assert queries.withdrawn_copies(spark, sf001, labels=("no such label",), out=scratch_dir).collect() == []
        assert not [f for f in os.listdir(scratch_dir) if f.startswith("list=")]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_sites_fill_up_by_their_trend(spark):
    rows = [raw_row(day, site, f"b{k}", size=10) for i, day in enumerate(DAYS[:3]) for site, n in (("grows", i + 1), ("same", 2), ("late", i // 2)) for k in range(n)]
    rows += [rows[0], raw_row(DAYS[0], "tape_MSS", "b"), raw_row(DAYS[3], "grows", "after")]
    capacities = [
        ("grows", 35, DAYS[0]), ("grows", 100, DAYS[3]), ("grows", 60, DAYS[6]),  # 30 bytes and 10 more a day
        ("same", 20, DAYS[0]), ("same", 19, DAYS[7]), ("late", 9, DAYS[2]), ("future", 5, DAYS[4]), ("empty", 0, DAYS[0]), ("tape_MSS", 5, DAYS[0]),
    ]
    table = spark.createDataFrame(capacities, "site string, disk_capacity long, applies_from date")
    found = {r.site: tuple(r)[1:] for r in forecast.site_fill_forecast(spark.createDataFrame(rows, REPLICAS), table, DAYS[2]).collect()}
    assert found == {
        "grows": (30, 35, 10.0, DAYS[6]),
        "same": (20, 20, 0.0, DAYS[7]),
        "late": (10, 9, 5.0, DAYS[2]),
        "empty": (0, 0, 0.0, None),
    }


@pytest.mark.parametrize("instance", ["GLOBAL", "phys01"])
def test_event_sizes_keep_their_ranks(spark, sf001, instance):
    _, _, files = duck_rows(
        sf001,
        f"""SELECT string_split(d_dataset, '/')[3], string_split(d_dataset, '/')[4], f_file_size, f_event_count
        FROM (SELECT DISTINCT * FROM catalog_files) f JOIN datasets d ON d.instance = f.instance AND d_dataset_id = f_dataset_id
        JOIN access_types a ON a.instance = d.instance AND dataset_access_type_id = d_dataset_access_type_id
        WHERE f.instance = upper('{instance}') AND dataset_access_type = 'VALID' AND f_event_count >= 1 AND f_file_size IS NOT NULL""",
    )
    groups = {}
    for campaign, tier, size, events in files:
        if campaign is not None and tier is not None:
            groups.setdefault((campaign, tier), []).append((size, events))
    found = {(r.campaign, r.tier): r for r in queries.event_size_profile(spark, sf001, instance).collect()}
    assert groups and found.keys() == groups.keys()
    for key, rows in groups.items():
        r, events = found[key], sum(e for _, e in rows)
        assert (r.files, r.events, r.mean_size) == (len(rows), events, sum(s for s, _ in rows) / events)
        for q, value in ((0.5, r.median_size), (0.95, r.p95_size)):
            assert sum(s / e < value for s, e in rows) <= (q + 0.01) * len(rows)
            assert sum(s / e <= value for s, e in rows) >= (q - 0.01) * len(rows)


def test_archive_gaps_between_first_day_and_latest_of_all(spark):
    paths = [
        ("/a/2016/02/27/x", 1), ("/a/2016/03/01/y/z", 1), ("/a/2016/03/01/x", 1),
        ("/a/2016/02/28/_SUCCESS", 1), ("/a/2016/02/28/.tmp/x", 1), ("/a/2016/02/29/x", 0),  # no data
        ("/a/2016/02/30/x", 1), ("/a_old/2016/02/28/x", 1), ("/a/2016/02/28", 1), ("/a/b/2016/02/28/x", 1),
        ("/a/2016/02/27/2016/03/03/x", 1),  # of both /a and the root below it
    ]
    streams = spark.createDataFrame([("A", "/a"), ("B", "/a/b"), ("C", "/a/2016/02/27"), ("D", "/d")], "stream string, root string")
    found = storage.archive_gaps(streams, spark.createDataFrame(paths, "path string, length long")).collect()
    day = dt.date
    assert sorted(map(tuple, found)) == [
        ("A", day(2016, 2, 28), day(2016, 2, 29), 2),
        ("A", day(2016, 3, 2), day(2016, 3, 3), 2),
        ("B", day(2016, 2, 29), day(2016, 3, 3), 4),
    ]
