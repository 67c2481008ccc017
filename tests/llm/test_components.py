"""Connected components against a plain search, with links in one task and in many."""

import random

import pytest

from corvid.llm.components import components


@pytest.mark.parametrize(("task_rows", "small"), [(50_000, 500_000), (40, 0)])
def test_components_equal_plain_search(spark, task_rows, small):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]  # repeated links and loops included
    links += [(1000, x) for x in range(1001, 1100)] + [(x, x + 1) for x in range(2000, 2040)] + [(5, 5), (1001, 1000)]
    near: dict[int, set[int]] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    expected, reached = {}, set()
    for start in sorted(near):
        todo = [] if start in reached else [start]
        while todo:
            x = todo.pop()
            if x not in reached:
                reached.add(x)
                todo += near[x]
                if x != start:
                    expected[x] = start
    found = components(spark.createDataFrame(links, "a long, b long"), task_rows, small).collect()
    assert len(found) == len(expected) and {x.node: x.root for x in found} == expected


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
