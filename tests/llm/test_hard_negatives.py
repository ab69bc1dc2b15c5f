"""Hard negatives against scores of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sondeflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, block int, v string"


def expected(rows, is_anchor):
    whole = {}
    for i, v, label, *_ in rows:
        if None in (i, v, label) or any(x is None or not math.isfinite(x) for x in v):
            continue
        whole[i] = max(whole.get(i, (-1, [])), (label, [math.floor(256 * x) for x in v]))
    out = []
    for a, (label, q) in whole.items():
        if not is_anchor(a):
            continue
        score = {i: sum(x * y for x, y in zip(q, v)) for i, (_, v) in whole.items()}
        ranked = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if i != a and whole[i][0] == label][:5]:
            near = [i for i in ranked if whole[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("bucket_rows, spread", [(8192, 1.0), (16, 0.15)])
def test_equals_all_pairs(spark, monkeypatch, bucket_rows, spread):
    # Vectors made up for the test: clusters, copies with tied scores, many lengths, and unusable rows.
    monkeypatch.setattr(hn, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    halves = [k / 32 for k in range(-96, 97)]

    def vector():
        size = rng.choice([0.3, 1, 3])
        return [min(halves, key=lambda h: abs(h - size * (x + rng.gauss(0, spread)))) for x in rng.choice(centres)]

    rows = [(i, vector(), rng.choice([0, 0, 1, 2]), 1, "x") for i in range(400)]
    rows += [(400 + i, rows[3][1], i % 3, 1, "x") for i in range(60)] + [(460, [0.0] * 8, 0, 1, "x"), (470, [1.0, 0.5], 1, 1, "x")]
    rows += [(None, vector(), 1, 1, "x"), (500, None, 1, 1, "x"), (510, vector(), None, 1, "x"), (520, [float("nan")] * 8, 0, 1, "x"),
             (530, [None] * 8, 0, 1, "x"), (540, [float("inf")] * 8, 0, 1, "x"), (10, vector(), 0, 1, "x"), rows[20]]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = hn.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_narrow_ranges_leave_few_candidates():
    import numpy as np

    rows = np.floor(np.random.default_rng(1).normal(size=(4000, 4)) * 256)
    bucket = hn.make_buckets(np.arange(4000), np.zeros(4000, int), rows)[0]
    query = bucket.rows[7] / np.linalg.norm(bucket.rows[7])
    cosines = bucket.rows @ query / np.linalg.norm(bucket.rows, axis=1)
    found = hn.candidates(bucket, query, 0.97)
    assert set(np.flatnonzero(cosines >= 0.97)) <= set(found) and len(found) < 1000


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
