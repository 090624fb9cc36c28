"""Queries over the hand-sized fixture, with results worked out by hand."""

from __future__ import annotations

import pytest

from stowage.plans import queries as Q
from tests.golden import write_golden_tables

D1, D2, D3, D4, D5, D7 = (
    "/D1/CampA/AOD",
    "/D2/CampA/RAW",
    "/D3/CampA/AOD",
    "/D4/CampB/AOD",
    "/D5/CampC/RAW",
    "/D7/CampD/AOD",
)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replica_export(spark, golden):
    got = rows(Q.replica_export(spark, golden))
    assert got == [
        ("20170228", "T0_Z", D3, 4, "20170227", 1),
        ("20170228", "T1_X_Disk", D1, 40, "20170228", 1),
        ("20170228", "T1_X_Disk", D1, 60, "20170228", 1),
        ("20170228", "T2_Y", D1, 100, "20170227", 2),
        ("20170228", "T2_Y", D4, 30, "20170227", 2),
        ("20170228", "T3_W", D7, 0, "20170227", None),
    ]


def test_catalog_export_counts_each_block_once(spark, golden):
    assert rows(Q.catalog_export(spark, golden)) == [
        (D1, 2, 12, 100),
        (D2, 1, 3, 200),
        (D3, 1, 1, 50),
        (D4, 1, 2, 30),
        (D5, 1, 4, 70),
    ]
    legacy = dict((r[0], r[1]) for r in rows(Q.catalog_export_legacy(spark, golden)))
    assert legacy[D1] == 4


def test_site_totals_and_tiers(spark, golden):
    assert rows(Q.site_totals_report(spark, golden)) == [
        ("T0_Z", 1, 4),
        ("T1_X_Disk", 2, 100),
        ("T2_Y", 2, 130),
        ("T3_W", 1, 0),
    ]
    assert rows(Q.site_tier_usage(spark, golden)) == [
        ("T1", "AOD", 2, 100),
        ("T2", "AOD", 2, 130),
        ("T3", "AOD", 1, 0),
    ]
    assert rows(Q.catalog_tier_usage(spark, golden)) == [("AOD", 3, 180), ("RAW", 2, 270)]


def test_logical_sizes_keyed_and_unkeyed(spark, golden):
    assert rows(Q.campaign_logical_size(spark, golden)) == [
        ("CampA", 300),
        ("CampB", 40),
        ("CampC", 70),
    ]
    assert rows(Q.campaign_logical_size_legacy(spark, golden)) == [
        ("CampA", 1240),
        ("CampB", 560),
        ("CampC", 280),
    ]


def test_physical_sizes_and_counts(spark, golden):
    assert rows(Q.campaign_physical_size(spark, golden)) == [
        ("CampA", 404),
        ("CampB", 30),
        ("CampD", 0),
    ]
    assert rows(Q.common_campaign_count(spark, golden)) == [(2,)]
    assert rows(Q.site_campaign_count(spark, golden)) == [
        ("T0_Z", 1),
        ("T1_X_Disk", 1),
        ("T1_X_MSS", 1),
        ("T2_Y", 2),
        ("T3_W", 1),
    ]


def test_top_sites_per_campaign(spark, golden):
    assert rows(Q.campaign_top_sites(spark, golden)) == [
        ("CampA", 4, 200, "T1_X_MSS", 100, "T1_X_Disk"),
        ("CampB", 1, 30, "T2_Y", None, None),
        ("CampD", 0, 0, "T3_W", None, None),
    ]
    assert rows(Q.campaign_top_sites_legacy(spark, golden)) == [
        ("CampA", 4, 200, "T1_X_MSS", 100, "T1_X_Disk"),
        ("CampB", 1, 30, "T2_Y", 0, "T0_Z"),
        ("CampD", 0, 0, "T0_Z", 0, "T1_X_Disk"),
    ]


def test_campaign_profile(spark, golden):
    assert rows(Q.campaign_export(spark, golden)) == [
        ("CampA", 300, 404, 4, 200, "T1_X_MSS", 100, "T1_X_Disk"),
        ("CampB", 40, 30, 1, 30, "T2_Y", None, None),
    ]


def test_campaign_tier_export(spark, golden):
    got = [tuple(r) for r in Q.campaign_tier_export(spark, golden).orderBy("rank").collect()]
    assert got == [
        ("CampA", "RAW", 200, 200, 0, 1),
        ("CampA", "AOD", 100, 200, 200, 2),
        ("CampB", "AOD", 30, 30, 30, 3),
    ]


def test_significant_sites(spark, golden):
    got = [(r.campaign, r.site) for r in Q.significant_sites(spark, golden).collect()]
    assert sorted(got) == [
        ("CampA", "T1_X_Disk"),
        ("CampA", "T1_X_MSS"),
        ("CampA", "T2_Y"),
        ("CampB", "T2_Y"),
    ]


def test_storage_locations_match_whole_path_segments(spark, golden):
    got = {r.stream: (r.size, r.is_total, r.position) for r in Q.storage_report(spark, golden).collect()}
    assert got == {
        "Logs (JSON)": (1124, False, 1),
        "Logs old": (100, False, 2),
        "Empty": (0, False, 3),
        "Total": (1224, True, 4),
    }


def test_campaign_site_matrix(spark, golden):
    matrix = Q.campaign_site_matrix(spark, golden)
    assert matrix.columns == ["campaign", "T0_Z", "T1_X_Disk", "T1_X_MSS", "T2_Y", "T3_W"]
    assert rows(matrix) == [
        ("CampA", 4, 100, 200, 100, 0),
        ("CampB", 0, 0, 0, 30, 0),
        ("CampD", 0, 0, 0, 0, 0),
    ]
