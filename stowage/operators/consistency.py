"""Consistency checks between snapshots and within the catalog.

* Replica churn: which block copies appeared at or disappeared from each site
  between consecutive snapshot days.
* Stale block records: catalog blocks whose recorded file count or size
  disagrees with the file rows that point at them.
* Replica block mismatches: replica copies whose reported size disagrees
  with the catalog's record of the block.
* Disk copies: how many disk sites hold every block of a dataset.
* Campaign size change: each campaign's replica bytes against the previous
  snapshot day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.sites import is_disk_site
from stowage.operators.ranking import number_rows
from stowage.sources.tables import CatalogTables


def replica_churn(replicas: DataFrame) -> DataFrame:
    """``snapshot_date, site, copies, appeared, appeared_bytes, disappeared,
    disappeared_bytes`` per snapshot day after the first and site.

    A copy is one (site, block) present on a day; repeated rows are one copy.
    ``appeared`` counts copies present that day but not on the previous
    snapshot day in the input, ``disappeared`` copies present on the previous
    snapshot day but not that day (with that day's bytes).

    Days are numbered once (a small, counted table broadcast to the rows).
    Each copy's (day, bytes) pairs are then gathered into one sorted array --
    at most one entry per day -- with map-side combining, so repeated rows
    are merged before the single shuffle by (site, block); each entry is
    turned into an arrival event on its day and, when the copy is absent the
    next day, a departure event on that day; one aggregation per (day, site)
    sums both.  No pair of days is ever joined.
    """
    rows = replicas.where(
        F.col("snapshot_date").isNotNull()
        & F.col("node_name").isNotNull()
        & F.col("block_name").isNotNull()
    ).select("snapshot_date", F.col("node_name").alias("site"), "block_name", "block_bytes")
    days = number_rows(rows.select("snapshot_date").distinct(), [F.asc("snapshot_date")], "day_no")
    seen = (
        rows.join(days, "snapshot_date")
        .groupBy("site", "block_name")
        .agg(F.array_sort(F.collect_set(F.struct("day_no", "block_bytes"))).alias("seen"))
    )
    # Keep one entry per day (the largest bytes when repeated rows disagree).
    one_per_day = F.filter(
        F.col("seen"),
        lambda x, i: F.coalesce(F.get(F.col("seen"), i + 1)["day_no"] != x["day_no"], F.lit(True)),
    )
    def events(x, i):
        """A copy's arrival on its day, and its departure on the next day
        when it is absent then."""
        days_ = F.col("days")
        previous = F.coalesce(F.get(days_, i - 1)["day_no"], F.lit(0))
        following = F.coalesce(F.get(days_, i + 1)["day_no"], F.lit(0))
        is_new = previous != x["day_no"] - 1
        is_last = following != x["day_no"] + 1
        arrival = F.struct(
            x["day_no"].alias("day_no"),
            F.lit(1).alias("present"),
            is_new.cast("int").alias("new"),
            F.when(is_new, x["block_bytes"]).alias("new_bytes"),
            F.lit(0).alias("gone"),
            F.lit(None).cast("bigint").alias("gone_bytes"),
        )
        departure = F.struct(
            (x["day_no"] + 1).alias("day_no"),
            F.lit(0).alias("present"),
            F.lit(0).alias("new"),
            F.lit(None).cast("bigint").alias("new_bytes"),
            F.lit(1).alias("gone"),
            x["block_bytes"].alias("gone_bytes"),
        )
        return F.when(is_last, F.array(arrival, departure)).otherwise(F.array(arrival))

    per_copy = seen.select("site", one_per_day.alias("days"))
    per_day = (
        per_copy.select("site", F.explode(F.flatten(F.transform(F.col("days"), events))).alias("e"))
        .select("site", "e.*")
        .groupBy("day_no", "site")
        .agg(
            F.sum("present").cast("bigint").alias("copies"),
            F.sum("new").cast("bigint").alias("appeared"),
            F.sum("new_bytes").alias("appeared_bytes"),
            F.sum("gone").cast("bigint").alias("disappeared"),
            F.sum("gone_bytes").alias("disappeared_bytes"),
        )
    )
    zero = F.lit(0).cast("bigint")
    # Joining the day numbers back drops departures after the last day.
    return (
        per_day.where(F.col("day_no") > 1)
        .join(days, "day_no")
        .select(
            "snapshot_date",
            "site",
            "copies",
            "appeared",
            F.coalesce("appeared_bytes", zero).alias("appeared_bytes"),
            "disappeared",
            F.coalesce("disappeared_bytes", zero).alias("disappeared_bytes"),
        )
    )


def stale_block_records(cat: CatalogTables) -> DataFrame:
    """``instance, block_id, block_name, recorded_files, files,
    recorded_bytes, file_bytes`` for blocks whose recorded file count or
    size differs from their distinct file rows (a file repeated verbatim is
    one file).  Blocks without file rows count as 0 files and 0 bytes."""
    # Repeated file rows are merged map-side before anything is shuffled.
    distinct_files = cat.files.select(
        "instance", "f_block_id", "f_file_id", "f_file_size"
    ).dropDuplicates(["instance", "f_block_id", "f_file_id"])
    per_block = distinct_files.groupBy("instance", F.col("f_block_id").alias("block_id")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("f_file_size").alias("file_bytes")
    )
    blocks = cat.blocks.select(
        "instance",
        F.col("b_block_id").alias("block_id"),
        F.col("b_block_name").alias("block_name"),
        F.col("b_file_count").alias("recorded_files"),
        F.col("b_block_size").alias("recorded_bytes"),
    )
    zero = F.lit(0).cast("bigint")
    joined = blocks.join(per_block, ["instance", "block_id"], "left").select(
        "instance",
        "block_id",
        "block_name",
        "recorded_files",
        F.coalesce("files", zero).alias("files"),
        "recorded_bytes",
        F.coalesce("file_bytes", zero).alias("file_bytes"),
    )
    return joined.where(
        ~F.col("recorded_files").eqNullSafe(F.col("files"))
        | ~F.col("recorded_bytes").eqNullSafe(F.col("file_bytes"))
    )


def replica_block_mismatch(replicas: DataFrame, cat: CatalogTables) -> DataFrame:
    """``instance, site, block_name, block_files, catalog_files, block_bytes,
    catalog_bytes`` for replica copies whose reported file count or bytes
    differ from the catalog's record of the same block (matched by name in
    every instance that has it).  Repeated replica rows are one copy."""
    # Repeated rows are merged map-side before anything is shuffled.
    copies = (
        replicas.where(F.col("node_name").isNotNull() & F.col("block_name").isNotNull())
        .select(
            F.col("node_name").alias("site"), "block_name", "block_files", "block_bytes"
        )
        .dropDuplicates()
    )
    blocks = cat.blocks.select(
        "instance",
        F.col("b_block_name").alias("block_name"),
        F.col("b_file_count").alias("catalog_files"),
        F.col("b_block_size").alias("catalog_bytes"),
    )
    return (
        copies.join(blocks, "block_name")
        .where(
            ~F.col("block_files").eqNullSafe(F.col("catalog_files"))
            | ~F.col("block_bytes").eqNullSafe(F.col("catalog_bytes"))
        )
        .select(
            "instance",
            "site",
            "block_name",
            "block_files",
            "catalog_files",
            "block_bytes",
            "catalog_bytes",
        )
    )


def dataset_disk_copies(replicas: DataFrame, cat: CatalogTables) -> DataFrame:
    """``dataset, blocks, complete_disk_copies, partial_disk_sites`` for every
    dataset name of the catalog with blocks.

    ``blocks`` counts the dataset's distinct catalog block names.  A disk site
    holds a complete copy when it has a replica of every one of them (matched
    by block name under the same dataset name); a site holding some but not
    all of them is a partial site.  Replica rows are reduced to distinct
    (site, dataset, block) before they meet the catalog, and the per-site
    counts to one row per (dataset, site), so a hot site or dataset never
    concentrates raw rows.
    """
    catalog_blocks = (
        cat.blocks.select(
            "instance", F.col("b_dataset_id").alias("dataset_id"), F.col("b_block_name").alias("block_name")
        )
        .join(
            cat.datasets.select(
                "instance", F.col("d_dataset_id").alias("dataset_id"), F.col("d_dataset").alias("dataset")
            ),
            ["instance", "dataset_id"],
        )
        .where(F.col("dataset").isNotNull() & F.col("block_name").isNotNull())
        .select("dataset", "block_name")
        .distinct()
    )
    per_dataset = catalog_blocks.groupBy("dataset").agg(F.count(F.lit(1)).alias("blocks"))
    # Repeated rows are merged map-side before anything is shuffled.
    held = (
        replicas.where(is_disk_site("node_name"))
        .select(
            F.col("node_name").alias("site"),
            F.col("dataset_name").alias("dataset"),
            "block_name",
        )
        .distinct()
        .join(catalog_blocks, ["dataset", "block_name"])
        .groupBy("dataset", "site")
        .agg(F.count(F.lit(1)).alias("held"))
    )
    per_site = held.join(per_dataset, "dataset").groupBy("dataset").agg(
        F.count_if(F.col("held") == F.col("blocks")).alias("complete_disk_copies"),
        F.count_if(F.col("held") < F.col("blocks")).alias("partial_disk_sites"),
    )
    zero = F.lit(0).cast("bigint")
    return per_dataset.join(per_site, "dataset", "left").select(
        "dataset",
        "blocks",
        F.coalesce("complete_disk_copies", zero).alias("complete_disk_copies"),
        F.coalesce("partial_disk_sites", zero).alias("partial_disk_sites"),
    )


def campaign_size_change(daily: DataFrame) -> DataFrame:
    """``snapshot_date, campaign, phedex_size, previous_size, change`` per
    snapshot day after the first and campaign present that day or the
    previous snapshot day; a campaign absent on one of the two days counts
    0 bytes there.

    ``daily`` holds ``snapshot_date, campaign, phedex_size`` (one row per day
    and campaign).  Days are numbered once and each day's sums are matched
    with the previous day's by an equi-join on the day number.
    """
    days = number_rows(daily.select("snapshot_date").distinct(), [F.asc("snapshot_date")], "day_no")
    numbered = daily.join(days, "snapshot_date").select("day_no", "campaign", "phedex_size")
    previous = numbered.select(
        (F.col("day_no") + 1).alias("day_no"), "campaign", F.col("phedex_size").alias("previous_size")
    )
    zero = F.lit(0).cast("bigint")
    paired = numbered.join(previous, ["day_no", "campaign"], "full").where(F.col("day_no") > 1)
    # Joining the day numbers back drops the day after the last one.
    return paired.join(days, "day_no").select(
        "snapshot_date",
        "campaign",
        F.coalesce("phedex_size", zero).alias("phedex_size"),
        F.coalesce("previous_size", zero).alias("previous_size"),
        (F.coalesce("phedex_size", zero) - F.coalesce("previous_size", zero)).alias("change"),
    )
