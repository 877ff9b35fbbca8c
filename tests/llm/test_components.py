"""Components against a direct traversal."""

from __future__ import annotations

import random

from tripyard.llm.components import components


def test_chains_stars_and_odd_edges(spark):
    rng = random.Random(2)
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)] + [(7, 7), (None, 3), (1, 0), (1, 0), (300, 300)]
    label = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in label and b in label and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    got = components(spark.createDataFrame(edges, "x bigint, y bigint")).collect()
    assert len(got) == len(label) and {r.node: r.component for r in got} == label
    assert components(spark.createDataFrame([], "x string, y string")).count() == 0
