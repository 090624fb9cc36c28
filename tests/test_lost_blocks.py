"""Lost blocks on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from stowage.operators.copies import lost_blocks


def test_lost_blocks_name_their_last_holders(spark):
    day = [dt.date(2017, 2, n) for n in (26, 27, 28)]
    replicas = [
        (day[0], "T1_A", "gone", "/p/c/t", 5),
        (day[1], "T2_B_MSS", "gone", "/p/c/t", 6),  # the last day: T1_A had dropped it
        (day[1], "T2_B_MSS", "gone", "/p/c/t", 6),  # a repeated row
        (day[1], "T2_C", "gone", None, 7),
        (day[0], "T1_A", "moved", "/p/c/t", 5),
        (day[2], "T3_D", "moved", "/p/c/t", 5),
        (day[0], "T1_A", "invalid", "/p/c/t", 5),
        (day[0], "T1_A", "unknown", "/p/c/t", 5),
    ]
    catalog = SimpleNamespace(
        blocks=spark.createDataFrame(
            [("GLOBAL", 1, "gone"), ("PHYS01", 2, "gone"), ("GLOBAL", 1, "moved"), ("GLOBAL", 2, "invalid"), ("PHYS01", 1, "invalid")],
            "instance string, b_dataset_id long, b_block_name string",
        ),
        datasets=spark.createDataFrame([("GLOBAL", 1, 1), ("GLOBAL", 2, 2), ("PHYS01", 2, 1)], "instance string, d_dataset_id long, d_dataset_access_type_id long"),
        access_types=spark.createDataFrame(
            [("GLOBAL", 1, "VALID"), ("GLOBAL", 2, "INVALID"), ("PHYS01", 1, "Valid")], "instance string, dataset_access_type_id long, dataset_access_type string"
        ),
    )
    table = spark.createDataFrame(replicas, "snapshot_date date, node_name string, block_name string, dataset_name string, block_bytes long")
    found = sorted(map(tuple, lost_blocks(table, catalog, day[2]).collect()))
    assert found == [("gone", "T2_B_MSS", day[1], "/p/c/t", 6), ("gone", "T2_C", day[1], None, 7)]
