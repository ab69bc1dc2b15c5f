"""Rows without ids, columns with clashing names, empty tables and texts without letters."""

import corpus_pipeline
from sondeflow.llm import language_id, mixing


def test_mixing_rows_without_ids_and_any_column_names(spark):
    names = ["_source", "_steps", "_draw", "_n", "_place", "row", "name", "steps", "mixed", "place", "n", "draw", "a.b", "copy"]
    docs = spark.range(400).selectExpr("CAST(NULL AS long) AS doc_id", "concat('made-up text ', id + 100) AS text", "'s' AS source",
                                       *[f"id AS `{n}`" for n in names])
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = {r["text"]: r["count"] for r in mixed.groupBy("text").count().collect()}
    # A Poisson draw with mean 1 leaves out 37 per cent and repeats a quarter.
    assert 210 < len(counts) < 290 and 330 < sum(counts.values()) < 470 and max(counts.values()) > 1
    assert mixed.filter("`a.b` != _source OR text != concat('made-up text ', _source + 100)").isEmpty()


def test_pipeline_keeps_columns_of_search_exports(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('made-up text of some words ', id) AS text", "'s' AS source",
                                      "id * 2 AS _id", "'x' AS _source", "id * 3 AS _row", "id AS key")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.balance_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() > 0
        assert kept.filter("_id != doc_id * 2 OR _row != doc_id * 3 OR _source != 'x'").isEmpty()


def test_languages_of_signs_and_of_nothing(spark):
    rows = [(1, "² ½ ① Ⅷ _ 7", "aa"), (2, None, "aa"), (3, "one two three", "aa"), (4, "eins zwei drei", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.label_languages(docs, language_id.fit(docs)).collect()}
    assert found[1] == found[2] == ("und", 0.0) and found[3][0] == "aa" and found[4][0] == "bb"
    assert language_id.fit(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language_id.label_languages(docs, None).collect()} == {"und"}
