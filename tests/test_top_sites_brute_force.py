"""The zero-filled top-sites rule against a brute-force grid on random
(campaign, site, size) pairs with ties, zero and negative sizes.  The pairs
are made up for the test."""

from __future__ import annotations

import random

import pytest

from stowage.operators.campaigns import campaign_top_sites, campaign_top_sites_zero_filled


def _brute_force(pairs, zero_filled):
    sites = sorted({s for _, s, _ in pairs})
    by_campaign = {}
    for c, s, size in pairs:
        by_campaign.setdefault(c, {})[s] = size
    out = {}
    for c, held in by_campaign.items():
        candidates = {s: held.get(s, 0) for s in sites} if zero_filled else dict(held)
        ranked = sorted(candidates.items(), key=lambda kv: (-kv[1], kv[0].encode()))
        first = ranked[0]
        second = ranked[1] if len(ranked) > 1 else (None, None)
        sites_with_data = sum(1 for v in candidates.values() if v != 0)
        out[c] = (sites_with_data, first[1], first[0], second[1], second[0])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_top_sites_match_brute_force(spark, seed):
    rng = random.Random(seed)
    sites = [f"T{rng.randint(0, 3)}_S{i:02d}" for i in range(rng.randint(1, 9))]
    pairs = []
    for c in range(rng.randint(1, 12)):
        for s in rng.sample(sites, rng.randint(1, len(sites))):
            pairs.append((f"C{c}", s, rng.choice([-3, -1, 0, 0, 1, 2, 2, 5, 9])))
    df = spark.createDataFrame(pairs, "campaign string, site string, size bigint").repartition(3)
    for zero_filled, op in ((False, campaign_top_sites), (True, campaign_top_sites_zero_filled)):
        got = {r.campaign: tuple(r)[1:] for r in op(df).collect()}
        assert got == _brute_force(pairs, zero_filled), (seed, zero_filled)
