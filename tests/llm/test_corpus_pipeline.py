"""Stages of the corpus pipeline on rows with repeated and missing ids."""

import random

import pytest

import corpus_pipeline


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.mark.parametrize("stage, kept_id", [(corpus_pipeline.drop_exact_copies, 5), (corpus_pipeline.drop_near_copies, 4)])
def test_one_row_of_each_group_stays(spark, stage, kept_id):
    rng = random.Random(3)
    loaded_twice, copied, without_id, first, second, unnamed = (prose(rng, 60) for _ in range(6))
    rows = [(1, loaded_twice), (1, loaded_twice), (4, copied), (5, copied), (None, copied), (None, without_id),
            (None, unnamed), (None, unnamed), (7, first), (7, second)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(1, loaded_twice), (kept_id, copied), (0, without_id), (0, unnamed), (7, first), (7, second)])


def test_rows_without_id_draw_their_own_copies(spark):
    docs = spark.range(300).selectExpr("CAST(NULL AS long) AS doc_id", "concat('text ', id + 100) AS text", "'s' AS source")
    mixed = corpus_pipeline.balance_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.filter("doc_id IS NOT NULL").isEmpty()
    # A Poisson draw with mean 1 leaves out 37 per cent.
    assert 150 < mixed.select("text").distinct().count() < 230
