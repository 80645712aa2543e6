"""Connected components against a walk over all links."""

from __future__ import annotations

import random

from derivscreen.llm.graph import connected_components


def test_components_of_links_spread_over_tasks(spark):
    rng = random.Random(8)
    links = [(k, k + 1) for k in range(0, 300) if k % 50]  # chains
    links += [(1000 + k % 3, 2000 + k) for k in range(200)]  # stars
    links += [(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(90)] + [(7, 7), (9, 8), (8, 9)]
    component = {node: node for link in links for node in link if link[0] != link[1]}
    for _ in component:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
        if not changed:
            break
    table = spark.createDataFrame(links, "a long, b long").repartition(9)
    found = connected_components(table).collect()
    assert len(found) == len(component) and {r.node: r.component for r in found} == component
    named = table.selectExpr("encode(lpad(a, 5, '0'), 'utf-8') a", "encode(lpad(b, 5, '0'), 'utf-8') b")
    assert {int(r.node): int(r.component) for r in connected_components(named).collect()} == component
    assert connected_components(table.limit(0)).collect() == []
