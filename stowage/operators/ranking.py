"""Ranking rows by a total order.

Every ranking in the package orders by its measure and then by its key, so
the order is total and ranks are reproducible whatever the partitioning.

* A top-n ranking (``limit > 0``) sorts with Spark's top-k operator
  (``TakeOrderedAndProject``): each task keeps its own best n rows, and only
  those n rows per task meet in the final step.
* Ranking all rows of a table that can grow with the data (campaigns, say)
  never moves them into one task: rows are range-partitioned and sorted by the
  order, each row is numbered within its partition, the numbering is
  materialised with a checkpoint in the shared checkpoint folder, and
  per-partition offsets (one row per partition) are added.
* ``number_rows`` is for tables with one row per snapshot day, site or storage
  location; one ordered window numbers them.

The caller picks by what the table is; no row count decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.sources.workspace import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits

def rank_rows(
    df: DataFrame, order: Sequence[Column], limit: int | None = None, rank_col: str = "rank"
) -> DataFrame:
    """Rank rows 1.. by ``order``; keep only the first ``limit`` when given."""
    if limit is not None and limit < 0:
        raise ValueError("limit must be >= 0")
    if limit:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return _rank_all(df, list(order), rank_col)


def number_rows(df: DataFrame, order: Sequence[Column], number_col: str = "rank") -> DataFrame:
    """Number the rows 1.. of a table with one row per day, site or location."""
    return df.withColumn(number_col, F.row_number().over(Window.orderBy(*order)))


def _rank_all(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    columns = df.columns
    row_id = F.monotonically_increasing_id()
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", row_id)
        .select(
            *columns,
            F.shiftright(F.col("_row_id"), _ROW_BITS).alias("_part"),
            (F.col("_row_id").bitwiseAND((1 << _ROW_BITS) - 1) + 1).alias("_local"),
        )
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.max("_local").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return numbered.join(offsets, "_part").select(
        *columns, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col)
    )


def running_total(
    df: DataFrame, group: str, order: Sequence[Column], amount: str, total_col: str = "before"
) -> DataFrame:
    """Add the sum of ``amount`` over the rows of the same ``group`` that come
    earlier in ``order``.

    A group may hold most rows of a large table: rows are range-partitioned by
    group and order and fixed with a checkpoint; each partition sums its own
    rows, and the totals of earlier partitions (one row per partition and
    group) are added.
    """
    shared_dir(df.sparkSession)
    by = [F.col(group), *order]
    dealt = df.repartitionByRange(*by).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = (Window.unboundedPreceding, -1)
    totals = dealt.groupBy(group, "_part").agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        group, "_part", F.sum("_total").over(Window.partitionBy(group).orderBy("_part").rowsBetween(*earlier)).alias("_offset")
    )
    own = F.sum(amount).over(Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(*earlier))
    zero = F.lit(0).cast("bigint")
    return (
        dealt.withColumn("_own", own)
        .join(offsets, [group, "_part"])
        .select(*df.columns, (F.coalesce("_own", zero) + F.coalesce("_offset", zero)).alias(total_col))
    )


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    limit: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank rows 1.. within each group of ``partition``; keep the first
    ``limit`` per group when given (Spark limits each group before the
    shuffle)."""
    if limit is not None and limit < 0:
        raise ValueError("limit must be >= 0")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
    )
    if limit:
        ranked = ranked.where(F.col(rank_col) <= limit)
    return ranked
