"""Ranking order, thresholds and empty snapshots."""

from __future__ import annotations

from stowage.operators.campaigns import campaign_site_share, significant_sites
from stowage.plans import queries as Q


def _ranked(df, key):
    return [tuple(r) for r in df.orderBy("rank").select("rank", *key).collect()]


def _assert_ranked(rows, descending_measure_index, tie_index):
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    for a, b in zip(rows, rows[1:]):
        ma, mb = a[descending_measure_index], b[descending_measure_index]
        assert ma > mb or (ma == mb and a[tie_index] < b[tie_index])


def test_leaderboards_are_in_rank_order(spark, sf001):
    phys = _ranked(Q.top_campaigns_physical(spark, sf001), ["phedex_size", "campaign"])
    assert len(phys) == 100
    _assert_ranked(phys, 1, 2)
    logical = _ranked(Q.top_campaigns_logical(spark, sf001).where("dbs_size IS NOT NULL"), ["dbs_size", "campaign"])
    _assert_ranked(logical, 1, 2)
    sites = _ranked(Q.top_sites(spark, sf001), ["campaign_count", "site"])
    _assert_ranked(sites, 1, 2)


def test_per_site_tier_ranks_restart(spark, sf001):
    rows = Q.site_tier_report(spark, sf001).collect()
    by_tier = {}
    for r in rows:
        by_tier.setdefault(r.site_tier, []).append((r.rank, r.tier_count, r.tier))
    assert set(by_tier) <= {"T1", "T2", "T3"}
    for ranked in by_tier.values():
        ranked.sort()
        assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1))
        assert len(ranked) <= 5
        for a, b in zip(ranked, ranked[1:]):
            assert a[1] > b[1] or (a[1] == b[1] and a[2] < b[2])


def test_exactly_one_percent_is_not_significant(spark):
    pairs = spark.createDataFrame(
        [("C", "A", 10), ("C", "B", 11), ("C", "D", 979), ("Z", "A", 0)],
        "campaign string, site string, size bigint",
    )
    kept = significant_sites(campaign_site_share(pairs), 0.01)
    assert sorted((r.campaign, r.site) for r in kept.collect()) == [("C", "B"), ("C", "D")]


def test_an_empty_snapshot_gives_empty_results_with_full_schemas(spark, sf001):
    assert [tuple(r) for r in Q.common_campaign_count(spark, sf001, day="20170101").collect()] == [(0,)]
    empty = Q.replica_export(spark, sf001, day="20170101")
    assert empty.columns == ["date", "site", "dataset", "size", "replica_date", "groupid"]
    assert empty.count() == 0
    assert Q.campaign_top_sites(spark, sf001, day="20170101").count() == 0
    assert Q.site_tier_report(spark, sf001, day="20170101").count() == 0
