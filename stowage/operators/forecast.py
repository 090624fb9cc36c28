"""When disk sites outgrow their declared capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.sites import is_disk_site
from stowage.operators.copies import capacity_periods, disk_bytes_by_day


def site_fill_forecast(replicas: DataFrame, capacities: DataFrame, day: dt.date, horizon: int = 365) -> DataFrame:
    """``site, size, capacity, daily_growth, full_on`` per disk site with a
    declared capacity on ``day``.

    A line fitted by least squares through the site's bytes on all snapshot days
    up to ``day`` gives its growth; days without copies count as 0 bytes.
    ``full_on`` is the first day, at most ``horizon`` days ahead, on which size
    and growth exceed the capacity declared for then, and NULL if there is none.
    """
    until_now = replicas.where(F.col("snapshot_date") <= F.lit(day))
    ago = F.datediff("snapshot_date", F.lit(day)).cast("decimal(9,0)")  # 0 or less
    days = until_now.select("snapshot_date").distinct().agg(
        F.count("*").cast("decimal(9,0)").alias("n"), F.sum(ago).cast("decimal(12,0)").alias("x"), F.sum(ago * ago).cast("decimal(18,0)").alias("xx")
    )
    # Sums of whole numbers are exact, so a site that never changes grows by exactly 0.
    sites = disk_bytes_by_day(until_now).groupBy("site").agg(
        F.sum(F.when(F.col("snapshot_date") == F.lit(day), F.col("size"))).alias("size"),
        F.sum("size").cast("decimal(22,0)").alias("y"),
        F.sum(F.col("size") * ago).cast("decimal(26,0)").alias("xy"),
    )
    periods = capacity_periods(capacities).where(is_disk_site("site")).groupBy("site").agg(
        F.array_sort(F.collect_list(F.struct("applies_from", "until", "capacity"))).alias("periods")  # one per declaration
    )
    now = F.filter("periods", lambda p: (p["applies_from"] <= F.lit(day)) & (p["until"].isNull() | (p["until"] > F.lit(day))))
    nothing = F.lit(0).cast("decimal(1,0)")
    above = (F.col("n") * F.coalesce("xy", nothing) - F.col("x") * F.coalesce("y", nothing)).cast("double")
    below = (F.col("n") * F.col("xx") - F.col("x") * F.col("x")).cast("double")
    ahead = F.sequence(F.lit(0), F.lit(horizon))

    def too_small(i):
        then = F.date_add(F.lit(day), i)
        needed = F.col("size") + F.col("daily_growth") * i
        return F.exists("periods", lambda p: (p["applies_from"] <= then) & (p["until"].isNull() | (p["until"] > then)) & (needed > p["capacity"]))

    return (
        periods.withColumn("capacity", F.get(now, F.lit(0))["capacity"])
        .where(F.col("capacity").isNotNull())
        .join(sites, "site", "left")
        .crossJoin(days)  # a single row
        .withColumn("size", F.coalesce("size", F.lit(0).cast("bigint")))
        .withColumn("daily_growth", F.when(below > 0, above / below).otherwise(0.0))
        .withColumn("full_on", F.date_add(F.lit(day), F.get(F.filter(ahead, too_small), F.lit(0))))
        .select("site", "size", "capacity", "daily_growth", "full_on")
    )
