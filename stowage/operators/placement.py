"""Plans for block copies: which to delete where disks are over-full, and where
to put second copies of blocks that only one site holds.

Sites are few and known one by one (a capacity, the bytes held, the room left);
copies are many.  So decisions that concern sites are taken on tables with one
row per site, and copies are only ever sorted along their sizes, never gathered
at one site's task.  A copy is one (site, block) of a day; repeated rows are one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.functions.sites import is_disk_site
from stowage.operators.ranking import running_total
from stowage.sources.workspace import shared_dir


def block_copies(replicas: DataFrame) -> DataFrame:
    """``site, block_name, size``, once per copy, of one day's rows."""
    named = replicas.where(F.col("node_name").isNotNull() & F.col("block_name").isNotNull())
    size = F.coalesce(F.max("block_bytes"), F.lit(0).cast("bigint"))
    return named.groupBy(F.col("node_name").alias("site"), "block_name").agg(size.alias("size"))


def disk_capacity(capacities: DataFrame, day: dt.date) -> DataFrame:
    """``site, capacity`` as declared for ``day``: each disk site's latest
    declaration that applies by then."""
    known = capacities.where(is_disk_site("site") & (F.col("applies_from") <= F.lit(day)))
    latest = F.max(F.struct("applies_from", "disk_capacity"))["disk_capacity"]
    return known.groupBy("site").agg(latest.alias("capacity")).where(F.col("capacity").isNotNull())


def disk_cleanup(copies: DataFrame, capacity: DataFrame) -> DataFrame:
    """``site, block_name, size`` of the copies to delete so that over-full
    disk sites fit their ``capacity`` again and every block keeps a disk copy.

    Each over-full site gives up its largest spare copies until it fits, so none
    of them goes needlessly.  A copy is spare unless its site has to keep the
    block.  Blocks with a copy at a site that isn't over-full need no such
    keeper; of the others, the site with the smallest part of its bytes to lose
    keeps each block.  Where a site has given up all it can and still doesn't
    fit, the blocks that it keeps go to sites that fit while they hold them, and
    the plan is made again.  Sites that fit keep their choice then, so this ends
    after at most one round per over-full site; usually it takes one or two.
    """
    shared_dir(copies.sparkSession)
    disk = copies.where(is_disk_site("site"))
    over = (
        disk.groupBy("site")
        .agg(F.sum("size").alias("used"))
        .join(capacity, "site")
        .where(F.col("used") > F.col("capacity"))
        .select("site", (F.col("used") - F.col("capacity")).alias("excess"), "used")
    )
    # at most one copy per site, so a block's copies make a small window
    of_block = Window.partitionBy("block_name")
    safe = F.bool_or(F.col("excess").isNull()).over(of_block)
    keeper = F.min(F.struct((F.col("excess") / F.col("used")).alias("part"), "site")).over(of_block)["site"]
    held = (
        disk.join(over, "site", "left")
        .select("site", "block_name", "size", "excess", F.when(~safe, keeper).alias("keeper"))
        .where(F.col("excess").isNotNull())
        .checkpoint()
    )
    while True:
        spare = held.where(F.col("keeper").isNull() | (F.col("keeper") != F.col("site")))
        ranked = running_total(spare, "site", [F.desc("size"), F.asc("block_name")], "size")
        gone = F.col("before") < F.col("excess")
        # over-full sites that even the loss of all spare copies leaves over-full
        given = spare.groupBy("site").agg(F.sum("size").alias("given"))
        stuck = held.select("site", "excess").distinct().join(given, "site", "left")
        stuck = stuck.where(F.coalesce("given", F.lit(0)) < F.col("excess")).select("site")
        kept_there = held.where(F.col("keeper") == F.col("site")).join(stuck, "site", "left_semi").select("block_name")
        takers = ranked.where(~gone & F.col("keeper").isNotNull()).join(stuck, "site", "left_anti")
        moves = takers.join(kept_there, "block_name", "left_semi").groupBy("block_name").agg(F.min("site").alias("taker"))
        moves = moves.checkpoint()
        if moves.isEmpty():
            return ranked.where(gone).select("site", "block_name", "size")
        held = held.join(moves, "block_name", "left").withColumn("keeper", F.coalesce("taker", "keeper")).drop("taker").checkpoint()


def second_copies(copies: DataFrame, capacity: DataFrame) -> DataFrame:
    """``block_name, from_site, to_site, size``: a second copy for every block
    that only one site holds, at disk sites with room under their ``capacity``.

    Each round allots the sites' room to the holders, in bytes and never to a
    holder itself.  A holder's blocks stand in a line by size, smallest first,
    and so do the shares of room that it got; a block goes to the share that it
    falls in as a whole.  Blocks across two shares wait for the next round, with
    the room then left.  It ends when no block fits anywhere but at its holder.
    """
    shared_dir(copies.sparkSession)
    spark = copies.sparkSession
    used = copies.groupBy("site").agg(F.sum("size").alias("used"))
    room = {
        r["site"]: r["room"]
        for r in capacity.join(used, "site", "left")
        .select("site", (F.col("capacity") - F.coalesce("used", F.lit(0))).alias("room"))
        .collect()  # one row per site
    }
    holders = copies.groupBy("block_name").agg(F.count(F.lit(1)).alias("sites"), F.min("site").alias("from_site"), F.max("size").alias("size"))
    left = holders.where("sites = 1").select("block_name", "from_site", "size").checkpoint()
    planned = left.select("block_name", "from_site", F.lit("").alias("to_site"), "size").limit(0)
    while room:
        best = sorted(room, key=lambda site: (-room[site], site))[:2]
        elsewhere = F.when(F.col("from_site") != best[0], room[best[0]]).otherwise(room[best[1]] if len(best) > 1 else -1)
        fitting = left.where(F.col("size") <= elsewhere)
        wanted = fitting.groupBy("from_site").agg(F.sum("size").alias("size")).orderBy("from_site").collect()
        if not wanted:
            break
        shares = allotted({r["from_site"]: r["size"] for r in wanted}, room)
        lined = running_total(fitting, "from_site", [F.asc("size"), F.asc("block_name")], "size", "start")
        # at most one share per holder and site; far fewer in fact
        places = spark.createDataFrame(shares, "from_site string, to_site string, low long, high long")
        inside = (F.col("start") >= F.col("low")) & (F.col("start") + F.col("size") <= F.col("high"))
        placed = lined.join(F.broadcast(places), "from_site").where(inside).select("block_name", "from_site", "to_site", "size").checkpoint()
        for r in placed.groupBy("to_site").agg(F.sum("size").alias("size")).collect():
            room[r["to_site"]] -= r["size"]
        planned = planned.union(placed)
        left = left.join(placed, "block_name", "left_anti").checkpoint()
    return planned


def allotted(wanted: dict[str, int], room: dict[str, int]) -> list[tuple[str, str, int, int]]:
    """Shares of the sites' room as (holder, site, first byte, last byte) in
    each holder's line of blocks.  The roomiest site comes first, so the first
    holder's smallest block fits and every round places something."""
    free, shares = dict(room), []
    for holder, size in wanted.items():
        at = 0
        for site in sorted(free.keys() - {holder}, key=lambda s: (-free[s], s)):
            share = min(free[site], size - at)
            if share < 0:
                break
            shares.append((holder, site, at, at + share))
            free[site] -= share
            at += share
            if at == size or not share:  # an empty share takes empty blocks
                break
    return shares
