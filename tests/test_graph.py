"""Connected components against a plain union-find."""

import random

import pytest

from sondeflow.operators.graph import connected_components
from sondeflow.session import ensure_checkpoint_dir


def union_find(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def components(spark, edges):
    df = spark.createDataFrame(edges, "a string, b string")
    return {r.vertex: r.component for r in connected_components(df).collect()}


def test_long_chain_with_random_names(spark):
    rng = random.Random(7)
    names = [f"{rng.random():.12f}" for _ in range(1000)]
    found = components(spark, list(zip(names, names[1:])))
    assert set(found) == set(names)
    assert set(found.values()) == {min(names)}


def test_random_graphs_equal_union_find(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(90)]
    edges += edges[:5] + [("hub", f"n{i}") for i in range(40)]
    expected = union_find([e for e in edges if e[0] != e[1]])
    assert components(spark, edges) == expected


def test_loops_nulls_and_no_edges(spark):
    assert components(spark, [("a", "a"), ("b", None)]) == {}


def test_cluster_without_shared_folder_is_refused():
    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        conf = Conf()

        class sparkContext:
            master = "spark://host:7077"

            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Session())
