"""Spelling variants against a comparison of all pairs of words."""

import collections
import random
import re
import zlib

from sondeflow.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n long, length int"


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    k = next((i for i in range(len(b)) if a[i] != b[i]), len(b))
    return a[k + 1:] == (b[k + 1:] if len(a) == len(b) else b[k:])


def expected(rows, min_length, min_count, ratio, thinning):
    counts = collections.Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            if h % thinning == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += len(run) >= min_length
    counts = {w: n for w, n in counts.items() if n >= min_count}
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_edit(v, w)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None
    out = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(out, key=repr)


def test_equals_all_pairs(spark):
    # Words made up for the test from few letters, so that many are one edit apart.
    rng = random.Random(8)
    stems = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(150)] + ["a" * n for n in range(5, 12)]
    weights = [2.0 ** -rng.randint(0, 10) for _ in stems]
    rows = [(i % 50 if i % 9 else None, " ".join(w.upper() if rng.random() < .1 else w for w in rng.choices(stems, weights, k=60)))
            for i in range(150)]
    long = "x" * 3000 + "y" * 4000
    rows += [(None, None), (1, ""), (1, "123 -- "), *[(9, f"{long} {long[1:]} {long}z")] * 6, (3, "Ä" * 7)]
    frame = spark.createDataFrame([(d, t, "w", 1, 1) for d, t in rows], SCHEMA)
    got = spelling_variants(frame, min_count=3, ratio=2, thinning=7)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, 6, 3, 2, 7)
    assert spelling_variants(frame.limit(0)).collect() == []


def test_groups_larger_than_a_block(spark):
    words = [f"pre{chr(97 + i)}{chr(97 + j)}post" for i in range(20) for j in range(20)]
    words += [f"pre{chr(97 + i)}post" for i in range(20)]
    frame = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    got = collections.Counter(r["word"] for r in near_words(frame).collect())
    assert got == {w: sum(one_edit(w, v) for v in words) for w in words}
