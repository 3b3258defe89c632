"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from contrail.llm.components import component_labels


def searched(pairs):
    """The smallest connected node of every node, by relabelling one link after the other."""
    labels = {node: node for pair in pairs for node in pair}
    for a, b in pairs:
        low, high = sorted((labels[a], labels[b]))
        labels = {node: low if label == high else label for node, label in labels.items()}
    return labels


@pytest.mark.parametrize("at_once", [1_000_000, 40])
def test_labels_equal_those_of_a_plain_search(spark, at_once):
    rng = random.Random(3)
    nodes = [rng.getrandbits(63) - 2**62 for _ in range(300)]
    chain = list(zip(nodes[:60], nodes[1:61], strict=True))
    hub = [(nodes[70], node) for node in nodes[71:120]]
    pairs = chain + hub + [tuple(rng.sample(nodes[120:], 2)) for _ in range(80)]
    pairs += pairs[:20] + [(b, a) for a, b in pairs[:20]]
    rng.shuffle(pairs)
    links = spark.createDataFrame(pairs, "a long, b long").repartition(7).checkpoint()
    found = component_labels(links, at_once).collect()
    assert len(found) == len({row.node for row in found})
    assert {row.node: row.label for row in found} == searched(pairs)


def test_no_links_have_no_labels(spark):
    assert component_labels(spark.createDataFrame([], "a long, b long")).collect() == []
