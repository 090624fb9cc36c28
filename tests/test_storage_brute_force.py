"""Bytes per storage root against a brute-force prefix test on random,
made-up paths: sibling folders that only start with a root, nested roots,
files whose path is a root, hidden and marker files."""

from __future__ import annotations

import random

import pytest

from stowage.operators.storage import stream_sizes
from stowage.sources import schemas


def _brute_force(roots, files):
    return {
        stream: sum(n for p, n in files if p == root or p.startswith(root + "/"))
        for stream, root in roots
    }


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_stream_sizes_match_prefix_rule(spark, seed):
    rng = random.Random(seed)
    parts = ["a", "b", "ab", "a_old", "x", "2017", "_SUCCESS", ".crc"]
    roots = sorted({"/" + "/".join(rng.choice(parts[:5]) for _ in range(rng.randint(1, 3))) for _ in range(6)})
    named = [(f"s{i}", r) for i, r in enumerate(roots)]
    files = []
    for _ in range(200):
        base = rng.choice(roots + ["/zz"])
        tail = "/".join(rng.choice(parts) for _ in range(rng.randint(0, 3)))
        sep = rng.choice(["/", "_old/", ""])
        path = base if not tail else base + sep + tail
        files.append((path, rng.randint(0, 1000)))
    files = list(dict(files).items())
    streams = spark.createDataFrame([(s, r, "csv") for s, r in named], schemas.DATA_STREAMS)
    listing = spark.createDataFrame([(p, n, None) for p, n in files], schemas.STREAM_FILES)
    got = dict(map(tuple, stream_sizes(streams, listing).collect()))
    assert got == _brute_force(named, files)
