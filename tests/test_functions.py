"""Edge cases of the column functions and parameter checks."""

from __future__ import annotations

import datetime as dt

import pytest

from stowage.functions import (
    campaign_of,
    epoch_day_text,
    is_disk_site,
    normalize_instance,
    normalize_instances,
    parse_day,
    parse_range,
    pb_pib_text,
    primary_of,
    ratio,
    terabytes,
    tier_of,
    with_readable_size,
)


def _one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_disk_sites_use_exact_case_sensitive_suffixes(spark):
    names = {
        "T1_XMSS": True,
        "T1_X_MSS_Disk": True,
        "T1_X_mss": True,
        "T1_X_buffer": True,
        "T1_X_Disk": True,
        "T2_Y": True,
        "T0_Z": True,
        "T1_X_MSS": False,
        "T1_X_Buffer": False,
        "T1_X_Export": False,
        None: False,
    }
    df = _one_column(spark, list(names), "string")
    got = {r.x: r.disk for r in df.select("x", is_disk_site("x").alias("disk")).collect()}
    assert got == names


def test_name_pieces(spark):
    cases = {
        "/A/B/C": ("A", "B", "C"),
        "A/B/C": ("B", "C", None),
        "/A/B": ("A", "B", None),
        "/A/B/C/D": ("A", "B", "C"),
        "/A//C": ("A", "", "C"),
        "/A/B/": ("A", "B", ""),
        "abc": (None, None, None),
        "": (None, None, None),
        None: (None, None, None),
    }
    df = _one_column(spark, list(cases), "string")
    rows = df.select("x", primary_of("x"), campaign_of("x"), tier_of("x")).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == cases


def test_epoch_day_is_utc_and_null_safe(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = _one_column(spark, [1488239999.9, 1488240000.0, -0.5, None], "double")
        got = [r.d for r in df.select(epoch_day_text("x").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["20170227", "20170228", "19691231", None]


def test_readable_sizes(spark):
    cases = {
        0: "0.0 B",
        1023: "1023.0 B",
        1024: "1.0 KB",
        1280: "1.2 KB",
        1536: "1.5 KB",
        1048575: "1024.0 KB",
        1048576: "1.0 MB",
        3 * 1024**4 + 1024**4 // 4: "3.2 TB",
        2**60: "1.0 EB",
        2**63 - 1: "8.0 EB",
        -1536: "-1.5 KB",
        None: None,
    }
    df = _one_column(spark, list(cases), "bigint")
    got = {r.x: r.readable for r in with_readable_size(df, "x", "readable").collect()}
    assert got == cases


def test_pb_pib_text(spark):
    cases = {
        1_500_000_000_000_000: "1.5 - 1.3",
        0: "0.0 - 0.0",
        5_000_000_000_000: "0.01 - 0.0",
        4_999_999_999_999: "0.0 - 0.0",
        2**48: "0.28 - 0.3",
        12_345_000_000_000_000: "12.35 - 11.0",
        None: None,
    }
    df = _one_column(spark, list(cases), "bigint")
    got = {r.x: r.t for r in df.select("x", pb_pib_text("x").alias("t")).collect()}
    assert got == cases


def test_ratio_rounds_half_to_even_and_guards_zero(spark):
    rows = [
        (9, 8, 1.12),
        (1135, 1000, 1.14),
        (2675, 1000, 2.68),
        (1, 3, 0.33),
        (2, 3, 0.67),
        (5, 0, None),
        (None, 3, None),
        (5, None, None),
        (9_000_000_000_000_000_000, 3, 3e18),
    ]
    df = spark.createDataFrame(rows, "a bigint, b bigint, want double")
    for r in df.select("want", ratio("a", "b").alias("got")).collect():
        assert r.got == r.want


def test_terabytes_round_half_away_from_zero(spark):
    df = _one_column(spark, [50_000_000_000, 49_999_999_999, 1_250_000_000_000, None], "bigint")
    got = [r.t for r in df.select(terabytes("x").alias("t")).collect()]
    assert got == [0.1, 0.0, 1.3, None]


def test_day_and_range_checks():
    assert parse_day("20170228") == dt.date(2017, 2, 28)
    assert parse_day(dt.date(2017, 2, 1)) == dt.date(2017, 2, 1)
    for bad in ["20170230", "2017022", "2017-02-28", "abcdefgh", "201702281"]:
        with pytest.raises(ValueError):
            parse_day(bad)
    assert parse_range("20170221", "20170228") == (dt.date(2017, 2, 21), dt.date(2017, 2, 28))
    with pytest.raises(ValueError):
        parse_range("20170228", "20170221")


def test_instance_checks():
    assert normalize_instance("phys01") == "PHYS01"
    assert normalize_instance("Global") == "GLOBAL"
    assert normalize_instances(None) == ["GLOBAL", "PHYS01", "PHYS02", "PHYS03"]
    assert normalize_instances(["phys03", "PHYS03"]) == ["PHYS03"]
    for bad in ["PHYS04", "", "global "]:
        with pytest.raises(ValueError):
            normalize_instance(bad)


def test_name_pieces_and_sites_match_plain_python_on_random_text(spark):
    import random

    rng = random.Random(7)
    alphabet = ["/", "/", "a", "B", "_MSS", "_Buffer", "_Export", "_mss", " ", "é", "-", ".", "*", "\\\\"]
    # Made-up names: random mixes of separators, suffixes and odd characters.
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    rows = df.select(
        "x", primary_of("x"), campaign_of("x"), tier_of("x"), is_disk_site("x").alias("disk")
    ).collect()
    for r in rows:
        pieces = r.x.split("/")
        want = tuple(pieces[i] if i < len(pieces) else None for i in (1, 2, 3))
        assert tuple(r[1:4]) == want, r.x
        assert r.disk == (not r.x.endswith(("_MSS", "_Buffer", "_Export"))), r.x
