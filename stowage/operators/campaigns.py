"""Campaign-level operators: reconciling the two catalogs, site profiles,
shares and the campaign x site matrix.

Their inputs are already aggregated per campaign, per (campaign, site) or per
dataset, so the shuffles here move one row per pair, never one per replica.
Per-campaign rankings are windows partitioned by campaign, whose partitions
hold at most one row per site.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.functions.names import campaign_of, tier_of
from stowage.functions.units import ratio
from stowage.operators.ranking import number_rows


def reconcile_campaigns(logical: DataFrame, physical: DataFrame) -> DataFrame:
    """``campaign, dbs_size, phedex_size, ratio`` for campaigns on both sides;
    one-sided campaigns are absent."""
    return logical.join(physical, "campaign").select(
        "campaign", "dbs_size", "phedex_size", ratio("phedex_size", "dbs_size").alias("ratio")
    )


def common_campaign_count(logical: DataFrame, physical: DataFrame) -> DataFrame:
    """Exactly one row, ``campaign_count``: campaigns present on both sides."""
    return (
        logical.select("campaign")
        .join(physical.select("campaign"), "campaign")
        .agg(F.count(F.lit(1)).alias("campaign_count"))
    )


def _top_two(pairs: DataFrame) -> DataFrame:
    """Per campaign: the first two (site, size) pairs by size descending, then
    site ascending, and the number of pairs with a non-zero size."""
    order = Window.partitionBy("campaign").orderBy(F.desc("size"), F.asc("site"))
    ranked = pairs.withColumn("_rank", F.row_number().over(order))
    first, second = F.col("_rank") == 1, F.col("_rank") == 2
    return ranked.groupBy("campaign").agg(
        F.count_if(F.col("size") != 0).alias("sites"),
        F.max(F.when(first, F.col("size"))).alias("mss"),
        F.max(F.when(first, F.col("site"))).alias("mss_name"),
        F.max(F.when(second, F.col("size"))).alias("second_mss"),
        F.max(F.when(second, F.col("site"))).alias("second_mss_name"),
    )


def campaign_top_sites(pairs: DataFrame) -> DataFrame:
    """``campaign, sites, mss, mss_name, second_mss, second_mss_name`` from
    (campaign, site, size) pairs; the second site is NULL for a one-site
    campaign."""
    return _top_two(pairs).select(
        "campaign", "sites", "mss", "mss_name", "second_mss", "second_mss_name"
    )


def campaign_top_sites_zero_filled(pairs: DataFrame) -> DataFrame:
    """Top sites as in ``campaign_top_sites``, except that every site of the
    day is a candidate for every campaign, with size 0 where the campaign has
    no rows.

    The zero-filled campaign x site grid is never built.  Candidates order as:
    positive sizes, then all zero-size candidates by site name, then negative
    sizes.  The zero-size candidates of a campaign are the day's sites minus
    the sites where it has a non-zero size; with sites numbered 1..S by name
    and that excluded set numbered r_1 < r_2 < ..., the j-th remaining site is
    number ``j + #{i : r_i - i < j}``.  Only those two positions are looked up;
    a position past the last site finds no name.
    """
    site_no = _site_numbers(pairs)

    nonzero = pairs.where(F.col("size") != 0).join(site_no, "site")
    excluded_order = Window.partitionBy("campaign").orderBy("site_no")
    gaps = nonzero.withColumn(
        "_gap", F.col("site_no") - F.row_number().over(excluded_order)
    )
    zero_slots = gaps.groupBy("campaign").agg(
        F.count_if(F.col("_gap") < 1).alias("_before1"),
        F.count_if(F.col("_gap") < 2).alias("_before2"),
    )

    base = _top_two(pairs.where(F.col("size") > 0)).select(
        "campaign",
        F.col("mss").alias("p1"),
        F.col("mss_name").alias("p1_name"),
        F.col("second_mss").alias("p2"),
        F.col("second_mss_name").alias("p2_name"),
    )
    negatives = _top_two(pairs.where(F.col("size") < 0)).select(
        "campaign",
        F.col("mss").alias("n1"),
        F.col("mss_name").alias("n1_name"),
        F.col("second_mss").alias("n2"),
        F.col("second_mss_name").alias("n2_name"),
    )
    counts = pairs.groupBy("campaign").agg(
        F.count_if(F.col("size") != 0).alias("sites"),
        F.count_if(F.col("size") > 0).alias("_positive"),
    )
    slot1 = F.lit(1) + F.coalesce(F.col("_before1"), F.lit(0))
    slot2 = F.lit(2) + F.coalesce(F.col("_before2"), F.lit(0))
    names = site_no.select(F.col("site_no").alias("_slot"), F.col("site").alias("_slot_name"))
    frame = (
        counts.join(base, "campaign", "left")
        .join(negatives, "campaign", "left")
        .join(zero_slots, "campaign", "left")
        .withColumn("_slot1", slot1)
        .withColumn("_slot2", slot2)
    )
    frame = frame.join(
        names.withColumnsRenamed({"_slot": "_slot1", "_slot_name": "z1_name"}), "_slot1", "left"
    ).join(names.withColumnsRenamed({"_slot": "_slot2", "_slot_name": "z2_name"}), "_slot2", "left")

    # The candidate list is P (positives) ++ Z (zeros) ++ N (negatives).
    zero = F.lit(0).cast("bigint")
    pos = F.col("_positive")
    z1_size = F.when(F.col("z1_name").isNotNull(), zero)
    z2_size = F.when(F.col("z2_name").isNotNull(), zero)
    has_z1, has_z2 = F.col("z1_name").isNotNull(), F.col("z2_name").isNotNull()
    first_size = F.when(pos >= 1, F.col("p1")).when(has_z1, z1_size).otherwise(F.col("n1"))
    first_name = F.when(pos >= 1, F.col("p1_name")).when(has_z1, F.col("z1_name")).otherwise(
        F.col("n1_name")
    )
    second_size = (
        F.when(pos >= 2, F.col("p2"))
        .when((pos == 1) & has_z1, z1_size)
        .when((pos == 1), F.col("n1"))
        .when(has_z2, z2_size)
        .when(has_z1, F.col("n1"))
        .otherwise(F.col("n2"))
    )
    second_name = (
        F.when(pos >= 2, F.col("p2_name"))
        .when((pos == 1) & has_z1, F.col("z1_name"))
        .when((pos == 1), F.col("n1_name"))
        .when(has_z2, F.col("z2_name"))
        .when(has_z1, F.col("n1_name"))
        .otherwise(F.col("n2_name"))
    )
    return frame.select(
        "campaign",
        "sites",
        first_size.alias("mss"),
        first_name.alias("mss_name"),
        second_size.alias("second_mss"),
        second_name.alias("second_mss_name"),
    )


def _site_numbers(pairs: DataFrame) -> DataFrame:
    """``site, site_no``: the day's distinct sites numbered 1.. by name."""
    sites = pairs.select("site").distinct()
    numbered = number_rows(sites, [F.asc("site")], "site_no")
    return numbered.select("site", F.col("site_no").cast("bigint").alias("site_no"))


def campaign_holdings(site_bytes: DataFrame) -> DataFrame:
    """``campaign, phedex_size, holdings``: each campaign's bytes at all sites
    and its (site, size) pairs at named ones, largest first, then by name.

    One aggregation gives what profiles and shares need, so they read the
    replicas once; a campaign has at most one pair per site."""
    zero = F.lit(0).cast("bigint")
    pair = F.struct(F.col("size").isNull().alias("unknown"), (zero - F.col("size")).alias("order"), "site", "size")
    pairs = F.array_sort(F.collect_list(F.when(F.col("site").isNotNull(), pair)))
    return (
        site_bytes.where(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(F.sum("size").alias("phedex_size"), pairs.alias("pairs"))
        .select("campaign", "phedex_size", F.transform("pairs", lambda p: F.struct(p["site"].alias("site"), p["size"].alias("size"))).alias("holdings"))
    )


def campaign_profile(logical: DataFrame, holdings: DataFrame) -> DataFrame:
    """``campaign, dbs_size, phedex_size, sites, mss, mss_name, second_mss,
    second_mss_name, holdings`` for every campaign present in both catalogs
    (exactly one row each, so the row count is the number of common campaigns)."""
    first, second = F.get("holdings", F.lit(0)), F.get("holdings", F.lit(1))
    filled = F.size(F.filter("holdings", lambda h: h["size"] != 0))
    return logical.join(holdings, "campaign").select(
        "campaign",
        "dbs_size",
        "phedex_size",
        filled.cast("bigint").alias("sites"),
        first["size"].alias("mss"),
        first["site"].alias("mss_name"),
        second["size"].alias("second_mss"),
        second["site"].alias("second_mss_name"),
        "holdings",
    )


def holding_shares(profile: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns with ``campaign, site, size, total, share``, one row
    per holding of a profile's campaigns, as ``campaign_site_share`` has them."""
    total = F.aggregate("holdings", F.lit(0).cast("bigint"), lambda t, h: t + F.coalesce(h["size"], F.lit(0).cast("bigint")))
    rows = profile.select(*keep, "campaign", total.alias("total"), F.inline("holdings"))
    return rows.withColumn("share", F.try_divide("size", "total").cast("double"))


def campaign_site_share(pairs: DataFrame) -> DataFrame:
    """``campaign, site, size, total, share``: each site's share of its
    campaign's bytes; NULL share when the campaign total is 0."""
    total = F.sum("size").over(Window.partitionBy("campaign"))
    return pairs.select("campaign", "site", "size", total.alias("total")).withColumn(
        "share", F.try_divide(F.col("size"), F.col("total")).cast("double")
    )


def significant_sites(shares: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Sites holding strictly more than ``threshold`` of their campaign's
    bytes, compared exactly in decimal arithmetic; campaigns with total 0 give
    no rows and nothing is grouped into an 'other' row."""
    t = F.lit(Decimal(repr(float(threshold))))
    exceeds = F.col("size").cast("decimal(20,0)") > F.col("total").cast("decimal(20,0)") * t
    return shares.where((F.col("total") != 0) & exceeds)


def site_cells(pairs: DataFrame) -> DataFrame:
    """``campaign, _cells``: each campaign's (site -> size) map, at most one
    entry per site -- the same width as a row of the wide matrix."""
    return pairs.groupBy("campaign").agg(
        F.map_from_entries(F.collect_list(F.struct("site", "size"))).alias("_cells")
    )


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def site_column_exprs(sites: list[str]) -> list[str]:
    """SQL expressions for one size column per site, read from ``_cells``
    (0 where the campaign has no rows at the site)."""
    return [f"coalesce(_cells[{_sql_string(s)}], 0L) AS {_sql_name(s)}" for s in sites]


def campaign_site_matrix(pairs: DataFrame, sites: list[str] | None = None) -> DataFrame:
    """One row per campaign and one column per site, missing cells 0.

    Each campaign's (site, size) pairs become a map and every site column is
    a map lookup; this compiles to far less code than a many-valued pivot, and
    the whole projection is passed to Spark as one list of expressions.  The
    columns depend on the data: pass ``sites`` when known, otherwise the
    distinct site names are fetched (one small job).
    """
    if sites is None:
        sites = [r.site for r in pairs.select("site").distinct().orderBy("site").collect()]
    return site_cells(pairs).selectExpr("campaign", *site_column_exprs(sites))


def dataset_reconciliation(valid_sizes: DataFrame, replica_sizes: DataFrame) -> DataFrame:
    """``dataset, dbs_size, phedex_size, size_on_disk`` for names on both sides
    (matched exactly; NULL names never match)."""
    return valid_sizes.join(replica_sizes, "dataset").select(
        "dataset", "dbs_size", "phedex_size", "size_on_disk"
    )


def campaign_tier_size(reconciled: DataFrame) -> DataFrame:
    """``campaign, tier, dbs_size, phedex_size, size_on_disk`` summed over the
    datasets of each campaign and data tier; names lacking either drop out."""
    return (
        reconciled.select(
            campaign_of("dataset").alias("campaign"),
            tier_of("dataset").alias("tier"),
            "dbs_size",
            "phedex_size",
            "size_on_disk",
        )
        .where(F.col("campaign").isNotNull() & F.col("tier").isNotNull())
        .groupBy("campaign", "tier")
        .agg(
            F.sum("dbs_size").alias("dbs_size"),
            F.sum("phedex_size").alias("phedex_size"),
            F.sum("size_on_disk").alias("size_on_disk"),
        )
    )
