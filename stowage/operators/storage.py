"""Bytes stored under named storage locations.

A file lies under a location when its path equals the location's root or
starts with root + '/'; a sibling folder whose name merely starts with the
root (``root_old``) does not count.  Instead of testing every (file, root)
pair, file lengths are first summed per parent folder, every folder is expanded
into its ancestor folders (a path has a bounded depth), and ancestors are
equi-joined with the roots.  A file whose own path is a root is matched by a
second equi-join.  Names starting with '.' or '_' are ordinary files here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.functions.units import with_readable_size
from stowage.operators.ranking import number_rows

TOTAL_LABEL = "Total"


def _ancestors(folder):
    """Array of the folder and every ancestor folder ('/a/b' -> ['', '/a', '/a/b'])."""
    pieces = F.split(folder, "/")
    return F.transform(
        F.sequence(F.lit(1), F.size(pieces)),
        lambda i: F.array_join(F.slice(pieces, 1, i), "/"),
    )


def stream_sizes(streams: DataFrame, files: DataFrame) -> DataFrame:
    """``stream, size``: total file length under each stream root; 0 for a
    stream without files."""
    parent = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    by_folder = files.groupBy(parent.alias("folder")).agg(F.sum("length").alias("length"))
    ancestors = by_folder.select(F.explode(_ancestors(F.col("folder"))).alias("root"), "length")
    exact_files = files.select(F.col("path").alias("root"), "length")
    roots = streams.select("stream", "root")
    matched = (
        ancestors.join(roots, "root")
        .unionByName(exact_files.join(roots, "root"))
        .groupBy("stream")
        .agg(F.sum("length").alias("size"))
    )
    return streams.select("stream").join(matched, "stream", "left").select(
        "stream", F.coalesce(F.col("size"), F.lit(0).cast("bigint")).alias("size")
    )


def storage_report(sizes: DataFrame) -> DataFrame:
    """``position, stream, size, readable, is_total``: locations by size
    descending (ties by name), then a ``Total`` row with the sum."""
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0).cast("bigint")).alias("size")).select(
        F.lit(TOTAL_LABEL).alias("stream"), "size", F.lit(True).alias("is_total")
    )
    rows = sizes.select("stream", "size", F.lit(False).alias("is_total")).unionByName(total)
    order = [F.asc("is_total"), F.desc("size"), F.asc("stream")]
    ranked = number_rows(rows, order, "position")
    return with_readable_size(ranked, "size", "readable").select(
        "position", "stream", "size", "readable", "is_total"
    )


def archive_days(streams: DataFrame, files: DataFrame) -> DataFrame:
    """``stream, day`` for every day whose folder ``root/YYYY/MM/DD`` holds data.

    Empty files, and those with a name or folder below the day that starts with
    ``_`` or ``.``, are no data.  Paths are reduced to their distinct roots and
    days before they meet the streams.
    """
    pieces = F.split("path", "/")
    dated = F.transform(
        pieces,
        lambda _, i: F.struct(
            F.array_join(F.slice(pieces, 1, i), "/").alias("root"),
            F.array_join(F.slice(pieces, i + 1, 3), "-").alias("day"),
            F.slice(pieces, i + 4, F.size(pieces)).alias("rest"),
        ),
    )
    hidden = F.exists("at.rest", lambda piece: piece.startswith("_") | piece.startswith("."))
    found = (
        files.where((F.col("length") > 0) & F.col("path").rlike("/[0-9]{4}/[0-9]{2}/[0-9]{2}/"))
        .select(F.explode(dated).alias("at"))
        .where(F.col("at.day").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.size("at.rest") > 0) & ~hidden)
        .select("at.root", F.col("at.day").try_cast("date").alias("day"))
        .where("day IS NOT NULL")
        .distinct()
    )
    return streams.select("stream", "root").join(found, "root").select("stream", "day").distinct()


def archive_gaps(streams: DataFrame, files: DataFrame) -> DataFrame:
    """``stream, first_day, last_day, days`` per longest run of days without data,
    between a stream's own first day and the latest day of any stream."""
    days = archive_days(streams, files)
    latest = days.agg(F.date_add(F.max("day"), 1).alias("end"))
    following = F.lead("day").over(Window.partitionBy("stream").orderBy("day"))  # one row per day
    return (
        days.withColumn("following", following)
        .crossJoin(latest)  # a single row
        .select("stream", F.date_add("day", 1).alias("first_day"), F.date_sub(F.coalesce("following", "end"), 1).alias("last_day"))
        .where("first_day <= last_day")
        .withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("bigint"))
    )
