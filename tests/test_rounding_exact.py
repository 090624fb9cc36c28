"""The rounding helpers against exact decimal arithmetic on random 64-bit
inputs, including values exactly half-way and one unit either side."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

from stowage.functions.units import (
    PEBI,
    PETA,
    READABLE_UNITS,
    TERA,
    pb_pib_text,
    ratio,
    terabytes,
    with_readable_size,
)

EXACT = Context(prec=80)


def _quantize(num: int, den: int, places: str, mode) -> Decimal:
    return EXACT.divide(Decimal(num), Decimal(den)).quantize(Decimal(places), rounding=mode)


def _values(seed: int, halves: list[tuple[int, int]]) -> list[int]:
    """Random sizes, plus ``k * step + offset`` points around exact halves."""
    rng = random.Random(seed)
    values = [rng.randrange(0, 2**62) for _ in range(60)]
    values += [rng.randrange(0, 10**16) for _ in range(60)]
    for step, offset in halves:
        for _ in range(20):
            base = rng.randrange(0, 2**40) * step + offset
            values += [base - 1, base, base + 1]
    return [v for v in values if 0 <= v < 2**63]


def test_terabytes(spark):
    values = _values(1, [(10**11, 5 * 10**10)])
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = {r.x: r.t for r in df.select("x", terabytes("x").alias("t")).collect()}
    for v in values:
        assert got[v] == float(_quantize(v, TERA, "0.1", ROUND_HALF_UP)), v


def test_pb_pib_text(spark):
    values = _values(2, [(10**13, 5 * 10**12), (2**50 // 10 * 10, 2**49 // 10)])
    values += [k * 2**48 for k in range(1, 40)]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = {r.x: r.t for r in df.select("x", pb_pib_text("x").alias("t")).collect()}
    for v in values:
        pb = float(_quantize(v, PETA, "0.01", ROUND_HALF_UP))
        pib = float(_quantize(v, PEBI, "0.1", ROUND_HALF_UP))
        assert got[v] == f"{pb!r} - {pib!r}", v


def test_ratio(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(0, 10**17), rng.randrange(1, 10**17)) for _ in range(150)]
    pairs += [(d * k + d // 200, d) for d in (200, 2000, 10**6) for k in range(1, 30)]
    pairs += [(2675, 1000), (1125, 1000), (1135, 1000), (7, 0)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = {(r.a, r.b): r.q for r in df.select("a", "b", ratio("a", "b").alias("q")).collect()}
    for a, b in pairs:
        want = None if b == 0 else float(_quantize(a, b, "0.01", ROUND_HALF_EVEN))
        assert got[(a, b)] == want, (a, b)


def test_readable_sizes(spark):
    values = _values(4, [(1024**k // 10, 0) for k in range(1, 7)])
    values += [1024**k * m // 4 for k in range(1, 7) for m in (1, 5, 6, 4095)]
    values = [v for v in values if v < 2**63]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = {r.x: r.t for r in with_readable_size(df, "x", "t").collect()}
    for v in values:
        steps = 0
        while steps < 8 and v >= 1024 ** (steps + 1):
            steps += 1
        text = _quantize(v, 1024**steps, "0.1", ROUND_HALF_EVEN)
        assert got[v] == f"{text} {READABLE_UNITS[steps]}", v
