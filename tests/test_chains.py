"""Chains of steps, sittings and arrivals against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from viewcraft.plans import arrivals, impact

T = dt.datetime(2024, 1, 1)


def test_impact_equals_all_chains(spark):
    rng = random.Random(5)
    names = [*"abcdefgh", None, " ", "a"]
    pick = lambda: [rng.choice(names) for _ in range(rng.randrange(3))]
    steps = [(pick(), pick(), T + dt.timedelta(hours=rng.randrange(12))) for _ in range(40)]
    best = {}

    def follow(source, dataset, at, length):
        for inputs, outputs, time in steps:
            if dataset in inputs and (at is None or time > at):
                for target in {o for o in outputs if o and o.strip()}:
                    first, fewest = best.get((source, target), (time, length + 1))
                    best[source, target] = min(first, time), min(fewest, length + 1)
                    follow(source, target, time, length + 1)

    for name in "abcdefgh":
        follow(name, name, None, 0)
    table = spark.createDataFrame(steps, "input_sources array<string>, output_targets array<string>, executed_at timestamp_ntz")
    got = {tuple(r[:2]): tuple(r[2:]) for r in impact.trace_impact(table).collect()}
    assert got == {pair: value for pair, value in best.items() if pair[0] != pair[1]}
    assert max(length for _, length in got.values()) > 2
