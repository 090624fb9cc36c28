"""Laws that must hold between queries on the regular tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from stowage.operators.ranking import rank_rows
from stowage.operators.replicas import site_campaign_count_estimate
from stowage.plans import queries as Q
from stowage.sources.tables import Tables


def test_on_disk_bytes_never_exceed_physical_bytes(spark, sf001, odd_tables):
    for tables in (sf001, odd_tables):
        bad = Q.dataset_replica_size(spark, tables).where(F.col("size_on_disk") > F.col("phedex_size"))
        assert bad.count() == 0
        bad = Q.campaign_tier_size(spark, tables).where(F.col("size_on_disk") > F.col("phedex_size"))
        assert bad.count() == 0


def test_top_sites_are_ordered_and_distinct(spark, sf001):
    for query in (Q.campaign_top_sites, Q.campaign_top_sites_legacy):
        df = query(spark, sf001)
        assert df.where(F.col("second_mss") > F.col("mss")).count() == 0
        assert df.where(F.col("second_mss_name") == F.col("mss_name")).count() == 0


def test_matrix_rows_sum_to_physical_size(spark, sf001):
    matrix = Q.campaign_site_matrix(spark, sf001)
    sites = [c for c in matrix.columns if c != "campaign"]
    total = sum((F.col(f"`{s}`") for s in sites), F.lit(0))
    summed = matrix.select("campaign", total.alias("phedex_size"))
    physical = Q.campaign_physical_size(spark, sf001)
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, physical.collect()))


def test_shares_sum_to_one(spark, sf001):
    shares = Q.campaign_site_share(spark, sf001).where(F.col("total") > 0)
    sums = shares.groupBy("campaign").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_instance_sizes_add_up_to_campaign_sizes(spark, sf001):
    per_instance = Q.instance_campaign_logical_size(spark, sf001).groupBy("campaign").agg(
        F.sum("dbs_size").alias("dbs_size")
    )
    total = Q.campaign_logical_size(spark, sf001)
    assert sorted(map(tuple, per_instance.collect())) == sorted(map(tuple, total.collect()))


def test_daily_series_agrees_with_single_days(spark, sf001):
    daily = Q.campaign_physical_size_daily(spark, sf001).where(
        F.col("snapshot_date") == F.lit("2017-02-28").cast("date")
    )
    day = Q.campaign_physical_size(spark, sf001)
    assert sorted(map(tuple, daily.select("campaign", "phedex_size").collect())) == sorted(
        map(tuple, day.collect())
    )


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, sf001):
    base = sorted(map(tuple, Q.replica_export(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        other = sorted(map(tuple, Q.replica_export(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_estimated_campaign_counts_stay_within_the_bound(spark, sf001):
    exact = {r.site: r.campaign_count for r in Q.site_campaign_count(spark, sf001).collect()}
    for error in (0.05, 0.2):
        approx = {
            r.site: r.campaign_count
            for r in Q.site_campaign_count_approx(spark, sf001, relative_error=error).collect()
        }
        assert set(approx) == set(exact)
        for site, count in exact.items():
            assert abs(approx[site] - count) <= error * count + 1


def test_estimates_ignore_repeated_rows_and_order(spark, sf001):
    replicas = Tables(spark, sf001).replicas_on("20170228")
    once = site_campaign_count_estimate(replicas)
    twice = site_campaign_count_estimate(replicas.unionByName(replicas).repartition(5))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_ranking_all_rows_matches_a_window(spark, sf001):
    df = Q.campaign_site_size(spark, sf001).repartition(7)
    order = [F.desc("size"), F.asc("campaign"), F.asc("site")]
    ranked = rank_rows(df, order)
    expected = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, ranked.collect())) == sorted(map(tuple, expected.collect()))
    top = rank_rows(df, order, limit=5)
    assert sorted(map(tuple, top.collect())) == sorted(
        map(tuple, expected.where(F.col("rank") <= 5).collect())
    )


def test_all_instance_export_equals_the_per_instance_exports(spark, sf001, odd_tables):
    for tables in (sf001, odd_tables):
        combined = sorted(map(tuple, Q.catalog_export_all_instances(spark, tables).collect()), key=repr)
        separate = []
        for instance in ("GLOBAL", "PHYS01", "PHYS02", "PHYS03"):
            rows = Q.catalog_export(spark, tables, instance=instance).collect()
            separate += [(instance, *tuple(r)) for r in rows]
        assert combined == sorted(separate, key=repr)


def test_leaderboards_are_taken_from_the_profile(spark, sf001):
    profile = {tuple(r) for r in Q.campaign_export(spark, sf001).collect()}
    for query in (Q.top_campaigns_physical, Q.top_campaigns_logical):
        board = query(spark, sf001).drop("rank").collect()
        assert len(board) == min(100, len(profile))
        assert {tuple(r) for r in board} <= profile
