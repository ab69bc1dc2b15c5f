"""Text corpus operators against plain Python and SQL, on small tables with odd rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import duckdb
import pytest

from sondeflow.llm import exact_duplicates, language_id, licenses, mixing, near_duplicates, packing
from sondeflow.llm import quality_classifier, quality_rules, repeated_passages, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, n_words int, length int"


def prose(rng, n, stems="abcdefgh"):
    return " ".join("".join(rng.choices(stems, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the tests: copies, near copies, shared passages, nulls, blanks and a very long text."""
    rng = random.Random(5)
    base, passage = prose(rng, 200), prose(rng, 40)
    texts = [None, "", "  \n\t ", "One", "one", "ÉCOLE", "École", base, base.upper(), base, base + " end", "x " * 300,
             prose(rng, 60000), passage + " " + prose(rng, 30), prose(rng, 30) + "\n" + passage, "a\nb\na\n\nb b b b b"]
    for _ in range(30):
        words = base.split()
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = "changed" + str(rng.randrange(99))
        texts.append(" ".join(words))
    texts += [prose(rng, rng.randint(1, 80)) for _ in range(40)]
    return [(i, t, "ab"[i % 2] if i % 5 else None, f"s{i % 3}" if i % 7 else None, None, "clash", 1, 1)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def in_duckdb(rows, sql):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in rows])
    return sorted(con.execute(sql).fetchall())


def test_exact_duplicates_equal_sql(docs, rows, none):
    got = sorted(tuple(r) for r in exact_duplicates.exact_duplicates(docs).collect())
    assert got == in_duckdb(rows, exact_duplicates.DOCUMENT_COPIES_SQL)
    assert exact_duplicates.exact_duplicates(none).count() == 0


def test_filters_merge_without_loss(spark):
    rng = random.Random(1)
    # Several quotients, with remainders at both ends of their range, some repeated within and across partitions.
    values = [rng.randrange(5) << 32 | rng.choice([0, 2 ** 32 - 1, rng.randrange(2 ** 32), rng.randrange(40)]) for _ in range(900)]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(7)
    merged = exact_duplicates.merge_filters(exact_duplicates.build_filters(table)).collect()
    assert {r.fingerprint: r.n for r in merged} == collections.Counter(values)


def test_quality_measures_equal_sql(docs, rows, none):
    got = quality_rules.quality_verdicts(docs).collect()
    assert sorted(tuple(r)[:7] for r in got) == in_duckdb(rows, quality_rules.DOCUMENT_MEASURES_SQL)
    kept = sorted(r.doc_id for r in got if r.kept)
    good = quality_rules.good_documents(docs)
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == kept
    assert quality_rules.quality_verdicts(none).count() == 0
    assert quality_rules.good_documents(none).count() == 0


def test_each_quality_rule_rejects_in_any_order(spark):
    rng = random.Random(9)
    clean = prose(rng, 80)
    # Texts made up so that one rule each rejects them.
    bad = [clean + " #" * 40, "\n".join([*["same line here"] * 9, clean[:280], clean[280:]]), "y " * 90 + clean[:9],
           " ".join(prose(rng, 1) * 9 for _ in range(60)), clean + "!" * 60, prose(rng, 80, "ABCDEFGH") , " ".join(str(rng.random()) for _ in range(70))]
    table = spark.createDataFrame(list(enumerate([clean, *bad, None, "short text"])), "doc_id long, text string")
    verdicts = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(table).collect()}
    assert [i for i, kept in verdicts.items() if kept] == [0]
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
        assert [r.doc_id for r in quality_rules.good_documents(table, rules).collect()] == [0]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(docs, rows, none):
    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = near_duplicates.near_duplicates(docs, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_repeated_passages_equal_window_counts(docs, rows, none, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_PHRASES", 20)
    monkeypatch.setattr(repeated_passages, "TASK_DOCS", 5)
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_repeated_passages_of_repeated_and_null_ids(spark):
    rng = random.Random(8)
    passage, copied = prose(rng, 40), prose(rng, 50)
    rows = [(1, copied), (1, copied), (2, prose(rng, 90) + " " + passage), (2, prose(rng, 5)), (None, passage + " end"),
            (None, prose(rng, 60)), (3, passage + " " + prose(rng, 20))]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 41, 40), (0, 60, 0), (1, 50, 50), (1, 50, 50), (2, 5, 0), (2, 130, 40), (3, 60, 40)]


def test_packing_covers_every_token(docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected, total = {}, 0
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        total += len(ids)
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at:at + 4096]
            expected[doc_id, piece] = at, len(part), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
    got = packing.pack_documents(docs, path).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == expected
    bins = collections.defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(bins) == -(-total // 4096)
    assert packing.pack_documents(none, path).count() == 0


def test_words_tokenize_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        ids_of = packing.WordIds(file.read())
    text = "It's l'École, naïve été don't!? x_1 a b 12.5% ΑΣ İx <|endoftext|> ab<|endoftext|> ÀB;- 中文"
    joined = b"".join(ids_of[w] for w in text.encode().split())
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert joined == b"".join(i.to_bytes(4, "little") for i in whole)


def test_mixing_meets_target_weights(spark, docs, none):
    big = spark.range(6000).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "if(id % 6 = 0, 'small', 'big') AS source")
    mixed = mixing.mix_sources(big, {"small": 1.0, "big": 1.0})
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] - 3000) < 250 and abs(counts["big"] - 3000) < 250
    assert mixed.select("doc_id", "copy").distinct().count() == sum(counts.values())
    again = mixing.mix_sources(big, {"small": 1.0, "big": 1.0})
    assert {r["source"]: r["count"] for r in again.groupBy("source").count().collect()} == counts
    assert set(mixing.mix_sources(docs).columns) == {*docs.columns, "copy"}
    assert mixing.mix_sources(docs, {}).count() == 0
    assert mixing.mix_sources(none).count() == 0


def test_languages_of_words_in_switching_text(spark, docs, none):
    rng = random.Random(2)
    texts = [prose(rng, 60, stems) for stems in ("abcdefg", "tuvwxyz") for _ in range(20)]
    model = language_id.train(texts, ["first"] * 20 + ["second"] * 20)
    switching = prose(rng, 30, "abcdefg") + " " + prose(rng, 40, "tuvwxyz")
    odd = spark.createDataFrame([(1, switching), (2, None), (3, "12 .. !"), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.label_languages(odd, model).collect()}
    assert [(r.first_word, r.n_words, r.lang) for r in got[1].runs] == [(0, 30, "first"), (30, 40, "second")]
    assert got[1].lang_pred == "second"
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (2, 3, 4))
    assert language_id.label_languages(docs, model).count() == docs.count()
    assert language_id.label_languages(none, model).count() == 0


def test_held_out_accuracy(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    truth = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    held = [r for r in language_id.document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    scored = [r for r in quality_classifier.document_scores(spark, sf001).collect() if r.doc_id in labels]
    assert sum(r.kept == bool(labels[r.doc_id]) for r in scored) >= 0.95 * len(scored)


def test_classifier_takes_odd_rows(docs, none):
    assert quality_classifier.classify_quality(docs).filter("quality BETWEEN 0 AND 1").count() == docs.count()
    assert quality_classifier.classify_quality(none).count() == 0


def test_licenses_are_told_apart(spark, docs, none):
    texts = ["licensed under cc by nc 4.0", "words\nReleased under the MIT License!\nmore", None, "",
             "nothing here about terms", "Licensed under CC BY 4.0.\n\n" + licenses.TEMPLATES["MIT"][1].replace(" ", "\n")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(table).collect()}
    assert [got[i].license for i in range(6)] == ["CC-BY-NC-4.0", "MIT", None, None, None, "CC-BY-4.0"]
    assert got[5].licenses == ["CC-BY-4.0", "MIT"]
    assert licenses.scan_licenses(docs).count() == docs.count()
    assert licenses.scan_licenses(none).count() == 0


def test_licenses_inside_running_text(spark):
    # Notices made up for the test.
    comment = "# " + licenses.TEMPLATES["ISC"][1].replace(", and", ",\n#\n# and")
    texts = ["(c) 2023 Jane Doe. Released under the MIT License.",
             "the code that we wrote last year is released under the MIT license and may be " + "used " * 50,
             "# Copyright Jane Doe\n#\n" + comment + "\n#\n# THE SOFTWARE IS PROVIDED AS IS\n" + "# more words\n" * 40,
             "they released a record under the license of an MIT student"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(table).collect()}
    assert [got[i].licenses for i in range(4)] == [["MIT"], ["MIT"], ["ISC"], []]
    assert got[1].passage == "released under the MIT license"


def test_each_license_is_told_from_its_neighbours(spark):
    # Notices made up for the test.
    notices = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    assert {"All-Rights-Reserved", "AGPL-3.0", "CC-BY-NC-SA-4.0", "CC-BY-ND-4.0", "GPL-2.0", "LGPL-3.0"} <= {*licenses.TEMPLATES}
    texts = [line for _, text in notices for line in (text, f"(c) 2023 Jane Doe. {text} See the file for more.")]
    texts.append("Copyright 2023 Jane Doe. All rights reserved.\n\n" + licenses.TEMPLATES["BSD"][-1])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.license, r.licenses) for r in licenses.scan_licenses(table).orderBy("doc_id").collect()]
    assert got == [(name, [name]) for name, _ in notices for _ in range(2)] + [("BSD", ["All-Rights-Reserved", "BSD"])]


def test_audit_finds_exactly_the_damage(spark, tmp_path):
    pages = spark.createDataFrame(
        [(i, f"http://x/{i}" if i % 9 else None, ("é<p>" * (i % 50) + "\r\n\r\nWARC/1.1\r\n") if i % 11 else None)
         for i in range(300)] + [(7, "http://x/7", "again")], "page_id long, url string, html string")
    records = warc.page_records(pages, file_bytes=20_000)
    warc.write_warc(records, str(tmp_path / "archive"), 4)
    stored = warc.read_warc(spark, str(tmp_path / "archive"))
    assert sorted(bytes(r.record) for r in stored.collect()) == sorted(r.record.encode() for r in records.collect())
    assert warc.audit(stored, stored).count() == 0
    damaged = records.filter("record_id <> '5'").selectExpr(
        "file", "offset", "length", "record_id", "if(record_id = '8', concat(record, 'x'), record) AS record")
    found = {(r.record_id, r.status) for r in warc.audit(records, damaged).collect()}
    assert found == {("5", "missing"), ("8", "altered")}
    assert {(r.record_id, r.status) for r in warc.audit(damaged, records).collect()} == {("5", "extra"), ("8", "altered")}
    assert warc.audit(records.limit(0), records.limit(0)).count() == 0


def test_audit_of_a_damaged_file_names_only_damaged_records(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>" * 20) for i in range(100, 160)],
                                  "page_id long, url string, html string")
    records = [r.record.encode() for r in warc.page_records(pages).orderBy("offset").collect()]
    # Damage made up for the test: a missing record, a shortened one, one with a broken header and one with a changed byte.
    damaged = [*records[:5], *records[6:]]
    damaged[10] = damaged[10][:-9]
    damaged[20] = damaged[20].replace(b"Content-Length", b"Content-Lungth")
    damaged[30] = damaged[30].replace(b"</p>", b"</q>", 1)
    for folder, content in ("primary", records), ("replica", damaged):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "0.warc").write_bytes(b"".join(content))
    found = warc.audit(*(warc.read_warc(spark, str(tmp_path / folder)) for folder in ("primary", "replica"))).collect()
    assert sorted((r.record_id, r.status) for r in found) == [
        ("<urn:page:105>", "missing"), ("<urn:page:111>", "altered"), ("<urn:page:121>", "altered"), ("<urn:page:131>", "altered")]


def test_audit_finds_records_in_another_order(spark):
    rows = [(k % 2, k * 10, 10, str(k), f"record {k % 390}") for k in range(400)]
    schema = "file int, offset long, length long, record_id string, record string"

    def audit(change):
        changed = spark.createDataFrame([change(*row) for row in rows], schema)
        return sorted((r.status, int(r.record_id)) for r in warc.audit(spark.createDataFrame(rows, schema), changed).collect())

    # One record comes last, all follow later by the same distance, one file is reversed, its halves change places.
    assert audit(lambda file, offset, *rest: (file, 9999 if offset == 500 else offset, *rest)) == [("moved", 50)]
    assert audit(lambda file, offset, *rest: (file, offset + 7, *rest)) == []
    assert len(audit(lambda file, offset, *rest: (file, -offset if file else offset, *rest))) == 199
    halves = audit(lambda file, offset, *rest: (file, offset - 5000 if file and offset > 2000 else offset, *rest))
    assert halves and {status for status, _ in halves} == {"moved"} and all(k % 2 for _, k in halves)
