"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

import duckdb

TABLES = ("access_types", "datasets", "blocks", "catalog_files", "replicas", "data_streams", "stream_files", "site_capacities")

# DuckDB result type -> Spark simple type name.
_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    types = [str(t) for t in rel.types]
    return names, types, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(
            _dt.timezone.utc
        ).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same(df, tables_dir: str, sql: str):
    names, types, expected = duck_rows(tables_dir, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    wanted = [_TYPES.get(t, t) for t in types]
    assert spark_types == wanted, f"types {spark_types} != {wanted}"
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != {w}"
