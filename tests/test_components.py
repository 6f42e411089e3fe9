"""Tests for connected components on chain, star and random graphs."""

from random import Random

import pytest

from skyledger.operators import components
from tests.support.compare import collect_as_map


@pytest.mark.parametrize("last_edges", [0, 2000, components.LAST_EDGES])
def test_long_chains_and_stars_converge_in_few_iterations(
    spark, monkeypatch, last_edges
):
    rng = Random(0)
    edges = [(n, n + 1) for n in range(3000)]
    edges += [(-1, -n) for n in range(2, 1000)]
    edges += [
        (rng.randrange(5000, 7000), rng.randrange(5000, 7000)) for _ in range(900)
    ]
    edges += [(9000, 9000), (1, 0)]

    groups = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        small, large = sorted(
            (groups.setdefault(a, {a}), groups.setdefault(b, {b})), key=len
        )
        large |= small
        groups.update(dict.fromkeys(small, large))

    iterations = []
    original_merge_targets = components._merge_targets

    def spy_merge_targets(edges, salt):
        iterations.append(salt)
        return original_merge_targets(edges, salt)

    monkeypatch.setattr(components, "_merge_targets", spy_merge_targets)
    monkeypatch.setattr(components, "LAST_EDGES", last_edges)
    labels_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert collect_as_map(labels_df, "node", "component") == {
        n: min(group) for n, group in groups.items()
    }
    assert collect_as_map(labels_df, "node", "size") == {
        n: len(group) for n, group in groups.items()
    }
    assert len(iterations) < 25
