"""Mixing sources to target weights by Poisson replication.

The share of each source is measured over all documents.  Its repetition rate
is target share over present share, scaled so that no text is lost from the
mixture's total.  Every document then draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a number
hashed from the document and the seed: a rerun gives the same mixture, and the
expected amount of every source meets its target.  The copies are spread over
the whole corpus by a hashed key.

Documents are joined only with one row per source, so a source that holds most
of the corpus is never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, tables_path

SEED = 20


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends only on the arguments."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0 ** -53)


#: Cumulative Poisson probabilities for mean ``rate``, until the rest is below double precision.
#: Terms are computed as logarithms, so large means do not underflow.
CUMULATIVE_POISSON = """
    aggregate(
        sequence(1, int(ceil(rate + 10 * sqrt(rate) + 20))),
        named_struct('log_term', -rate, 'total', exp(-rate), 'steps', array(exp(-rate))),
        (s, k) -> named_struct(
            'log_term', s.log_term + ln(rate) - ln(k),
            'total', s.total + exp(s.log_term + ln(rate) - ln(k)),
            'steps', concat(s.steps, array(s.total + exp(s.log_term + ln(rate) - ln(k))))),
        s -> s.steps)
"""


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5) -> DataFrame:
    """``source, rate``: mean number of copies of a document of each source.

    ``weights`` are target shares by source (sources it lacks get none); without
    it the target is the present share to the power ``exponent``, which lifts
    small sources.  Shares are counted in characters.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("size"))
    if weights is None:
        target = F.pow(F.col("size").cast("double"), F.lit(exponent))
    else:
        pairs = [x for name, weight in weights.items() for x in (F.lit(name), F.lit(float(weight)))]
        known = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
        target = F.coalesce(F.try_element_at(known, F.coalesce("source", F.lit(""))), F.lit(0.0))
    sizes = materialize(sizes.withColumn("target", target), "source-sizes")
    all_size, all_target = sizes.filter("size > 0").agg(F.sum("size"), F.sum("target")).first()
    scaled = F.col("target") / F.lit(all_target or 1.0) * F.lit(float(all_size or 0)) / F.col("size")
    return sizes.select("source", F.when(F.col("size") > 0, scaled).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.5,
                seed: int = SEED) -> DataFrame:
    """Replicate documents so that sources meet their target shares, in shuffled order.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all its columns are
    returned, with ``copy`` (int, from 0) added or replaced.  A null source is
    a source of its own.  A source without any text has rate 0.  Rows that
    repeat a ``doc_id`` draw the same number of copies; rows without one draw by
    their text, so only equal texts draw alike.
    """
    rates = repetition_rates(docs.select("source", "text"), weights, exponent)
    steps = materialize(rates.select(
        F.col("source").alias("mixed"),
        F.when(F.col("rate") > 0, F.expr(CUMULATIVE_POISSON)).otherwise(F.array(F.lit(1.0))).alias("steps")), "rates")
    # The row travels as one column, so its columns may have any names.
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    by_text = F.concat(F.lit("text "), F.xxhash64("text").cast("string"))
    rows = docs.select(F.struct(*kept).alias("row"), "source", "doc_id",
                       F.coalesce(F.col("doc_id").cast("string"), by_text).alias("name"))
    drawn = rows.join(steps, F.col("source").eqNullSafe(F.col("mixed"))).withColumn("draw", _uniform(F.col("name"), F.lit(seed)))
    drawn = drawn.withColumn("n", F.expr("size(filter(steps, x -> x <= draw))"))
    copies = drawn.filter("n > 0").select("row", "doc_id", "name", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"))
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("name", "copy", F.lit(seed + 1))).otherwise(
        F.xxhash64("doc_id", "copy", F.lit(seed + 1)))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = copies.select("row", "copy", place.alias("place")).repartition(parts, "place").sortWithinPartitions("place")
    return shuffled.select("row.*", "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table with its sources balanced by the square root of their size."""
    return mix_sources(spark.read.parquet(tables_path(tables_dir, "documents")))
