"""Benchmark passages in documents, against a plain comparison of all windows."""

import hashlib
import random
import re

from sondeflow.llm.contamination import contaminated_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, item_id long, row long, words string, h int"


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = []
    for item, text in items:
        w = plain_words(text)
        n = min(10, len(w))
        windows += [(n, tuple(w[i:i + n]), item) for i in range(len(w) - n + 1) if w]
    out = []
    for doc, text in docs:
        w, hit, found = plain_words(text), set(), set()
        for n, window, item in windows:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(item)
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return out


def test_equals_all_windows(spark):
    # Texts made up for the test: short items, repeated words, odd ids, and passages cut at every place.
    rng = random.Random(3)

    def prose(n, letters="abcdé1"):
        return " ".join("".join(rng.choices(letters, k=3)) for _ in range(n))

    items = [(i, prose(rng.randint(1, 40))) for i in range(30)]
    items += [(7, prose(12)), (None, prose(15)), (40, None), (41, ""), (42, "--"), (43, "a a a a a a a a a a a a"), (44, "zz")]
    docs = [(None, None), (1, ""), (1, "..."), (2, "a " * 50), (3, "Zz zz"), (4, "ÉÀ É")]
    for k in range(120):
        text = rng.choice(items)[1] or ""
        w = text.split()
        a = rng.randrange(len(w) + 1)
        part = " ".join(w[a:a + rng.randint(1, 30)])
        docs.append((k % 90 if k % 11 else None, f"{prose(rng.randint(0, 30))}\n{part.upper() if k % 2 else part}; {prose(rng.randint(0, 15))}"))
    docs.append((500, " ".join(t for _, t in docs if t) * 3))
    frame = spark.createDataFrame([(d, t, 1, 1, "x", 1) for d, t in docs], SCHEMA)
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, length int")
    got = [tuple(r) for r in contaminated_words(frame, bench).collect()]
    assert sorted(got, key=repr) == sorted(expected(docs, items), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert contaminated_words(docs.limit(0), bench).collect() == []
    row = contaminated_words(docs, bench.limit(0)).first()
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)
