"""Readers of the input tables with their declared schemas.

A table named ``t`` is read from ``<root>/t.parquet`` (a file or a folder of
Parquet files, possibly partitioned) unless a path is given for it; with
``fmt="csv"`` it is read from ``<root>/t.csv`` (CSV files with a header line),
always with the declared schema.  Filters on
``snapshot_date`` and ``instance`` are written as plain column predicates, so
Spark pushes them into the Parquet scan (row-group skipping, or partition
pruning when the table is partitioned by that column).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.params import (
    DEFAULT_INSTANCE,
    normalize_instance,
    normalize_instances,
    parse_day,
    parse_range,
)
from stowage.sources.csv_io import read_csv
from stowage.sources.schemas import TABLES


@dataclass(frozen=True)
class CatalogTables:
    """The catalog tables of one or more instances, each with an ``instance``
    column so that ids are only ever matched within their own instance."""

    datasets: DataFrame
    blocks: DataFrame
    files: DataFrame
    access_types: DataFrame


class Tables:
    """Access to the input tables under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        paths: dict[str, str] | None = None,
        fmt: str = "parquet",
    ):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unsupported table format {fmt!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})
        self.fmt = fmt

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}.{self.fmt}")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self.fmt == "csv":
            return read_csv(self.spark, self.path(name), TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    # -- replicas -------------------------------------------------------
    def replicas(self, first=None, last=None) -> DataFrame:
        """Replica rows whose ``snapshot_date`` lies in ``[first, last]``.

        ``first`` and ``last`` are ``YYYYMMDD`` strings or dates; ``last``
        defaults to ``first``.  With no bounds, every row is returned.
        """
        if first is None and last is None:
            return self.table("replicas")
        lo, hi = _range(first, last if last is not None else first)
        return self.table("replicas").where(F.col("snapshot_date").between(F.lit(lo), F.lit(hi)))

    def replicas_on(self, day) -> DataFrame:
        """Replica rows of one snapshot day."""
        lo = day if isinstance(day, _dt.date) else parse_day(day)
        return self.table("replicas").where(F.col("snapshot_date") == F.lit(lo))

    # -- catalog --------------------------------------------------------
    def catalog(self, instances: Iterable[str] | str | None = None) -> CatalogTables:
        """Catalog tables restricted to the given instances (default: all)."""
        names = normalize_instances(instances)
        keep = F.col("instance").isin(names)
        return CatalogTables(
            datasets=self.table("datasets").where(keep),
            blocks=self.table("blocks").where(keep),
            files=self.table("catalog_files").where(keep),
            access_types=self.table("access_types").where(keep),
        )

    def instance(self, instance: str = DEFAULT_INSTANCE) -> CatalogTables:
        """Catalog tables of one instance; the name is checked first."""
        return self.catalog([normalize_instance(instance)])

    # -- storage listing ------------------------------------------------
    def data_streams(self) -> DataFrame:
        return self.table("data_streams")

    def stream_files(self) -> DataFrame:
        return self.table("stream_files")


def _range(first, last) -> tuple[_dt.date, _dt.date]:
    if isinstance(first, _dt.date) and isinstance(last, _dt.date):
        if first > last:
            raise ValueError(f"date range is reversed: {first} > {last}")
        return first, last
    return parse_range(first, last)
