"""Find benchmark passages in a corpus by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item; a shorter item is one
window as a whole.  The corpus has far too many windows to compare them all, so:

1. Windows of ``n`` words have the hashes of their runs of ``(n + 1) / 2`` words, and
   the smallest of these is the window's fingerprint.  Equal windows have equal
   fingerprints, so no shared window is missed.  Neighbouring windows mostly share
   their fingerprint, so a document has about one fingerprint for every three words.
2. Fingerprints of documents are joined with those of the benchmark.
3. The windows at the places found are extended to their words, which are compared
   with the words of the benchmark's windows.

Each length of window that occurs in the benchmark, ten at most, has its own
fingerprints.  All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, tables_path
from .texts import lower_ascii

WINDOW = 10
#: ASCII characters that are neither letters nor digits separate words; all others belong to words.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; a null text has none."""
    return F.array_remove(F.split(lower_ascii(text), GAPS), "")


def _run_length(window: int) -> int:
    """Words of a run: half a window, so that a window holds about as many runs as a run holds words."""
    return (window + 1) // 2


def _step(window: int) -> int:
    """Runs in a window, and windows that one place stands for."""
    return window - _run_length(window) + 1


def window_prints(hashes: str, window: int) -> str:
    """SQL for the fingerprint of every window of ``window`` words, from a column of word hashes."""
    run, runs_in_window = _run_length(window), _step(window)
    grams = ", ".join(f"{hashes}[i + {k}]" for k in range(run))
    grams = f"transform(sequence(0, size({hashes}) - {run}), i -> xxhash64({grams}))"
    if runs_in_window > 1:
        least = ", ".join(f"g[i + {k}]" for k in range(runs_in_window))
        grams = f"transform(array({grams}), g -> transform(sequence(0, size(g) - {runs_in_window}), i -> least({least})))[0]"
    return f"CASE WHEN size({hashes}) >= {window} THEN {grams} ELSE CAST(array() AS array<bigint>) END"


def places(hashes: str, window: int) -> str:
    """SQL for an array of ``length, start, print``: the places where the fingerprint of the windows changes.

    Every multiple of the step is a place too, so a place stands for at most a step of windows.
    """
    return f"""transform(array({window_prints(hashes, window)}), p -> filter(
        transform(p, (x, i) -> named_struct('length', {window}, 'start', i, 'print', x)),
        (x, i) -> i % {_step(window)} = 0 OR p[greatest(i - 1, 0)] != x.print))[0]"""


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, length, print, words``: the distinct windows of every item with a word."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    cut = items.withColumn("h", F.expr("transform(w, x -> xxhash64(x))"))
    prints = F.lit(None).cast("array<bigint>")
    for n in range(1, window + 1):
        here = F.size("w") >= window if n == window else F.size("w") == n
        prints = F.when(here, F.expr(window_prints("h", n))).otherwise(prints)
    cut = cut.select("item_id", "w", F.least(F.size("w"), F.lit(window)).alias("length"), prints.alias("p"))
    return cut.select("item_id", "w", "length", F.posexplode("p").alias("start", "print")).select(
        "item_id", "length", "print", F.expr("array_join(slice(w, start + 1, length), ' ')").alias("words")).distinct()


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Count the words of every document that stand in passages of benchmark items.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated``, one row per input row.  A word is hit if it stands in
    ``window`` consecutive words that an item has too, or in the whole of a shorter item.
    ``items_sha256`` digests the ids of the items found, sorted as text and joined by commas.

    Null and empty texts have no words and hit nothing.  Rows with equal or null ``doc_id``
    are documents of their own.  Rows of one ``item_id`` count as one item; items without an
    id hit words but are neither counted nor listed.
    """
    # Rows are told apart by a stored key, as ids may be null or repeated.
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        words(F.col("text")).alias("words"))
    keyed = materialize(keyed.withColumn("n_words", F.size("words").cast("long")), "document-words")
    wanted = materialize(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(r["length"] for r in wanted.select("length").distinct().collect())

    # No hints: Spark broadcasts the stored windows only if their files are small, and merges sorted sides if not.
    found = F.concat(F.array().cast("array<struct<length:int,start:int,print:bigint>>"),
                     *[F.expr(places("h", n)) for n in lengths])
    marks = keyed.select("row", F.expr("transform(words, x -> xxhash64(x))").alias("h")).select("row", found.alias("f"))
    # An outer explode, since Spark would test a plain one's input by computing it a second time.
    marks = marks.select("row", F.explode_outer("f").alias("f")).select("row", "f.*")
    marks = marks.join(wanted.select("length", "print").distinct(), ["length", "print"], "left_semi")
    marks = materialize(marks.groupBy("row").agg(F.collect_list(F.struct("length", "start")).alias("at")), "marks")

    ahead = F.element_at(F.create_map(*[F.lit(x) for n in lengths or [window] for x in (n, _step(n))]), F.col("m.length"))
    near = keyed.join(marks, "row").select("row", "words", F.explode("at").alias("m")).select(
        "row", "words", "m.length", F.explode(F.sequence(F.col("m.start"), F.col("m.start") + ahead - 1)).alias("start"))
    near = near.filter(F.col("start") + F.col("length") <= F.size("words")).select(
        "row", "length", "start", F.expr("array_join(slice(words, start + 1, length), ' ')").alias("words"))
    hits = materialize(near.join(wanted.select("length", "words", "item_id"), ["length", "words"]).select(
        "row", "length", "start", "item_id"), "hits")

    # Windows in order of their start: each adds the words that reach beyond those before it.
    covered = F.expr("""aggregate(array_sort(spans), named_struct('reach', 0, 'n', 0L), (a, s) -> named_struct(
        'reach', greatest(a.reach, s.start + s.length),
        'n', a.n + greatest(0, s.start + s.length - greatest(a.reach, s.start))), a -> a.n)""")
    per_row = hits.groupBy("row").agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                                      F.array_sort(F.collect_set("item_id")).alias("items"))
    per_row = per_row.select("row", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                             F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    return keyed.select("row", "doc_id", "n_words").join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the ``documents`` table that also stand in passages of the ``benchmark`` table."""
    return contaminated_words(spark.read.parquet(tables_path(tables_dir, "documents")),
                              spark.read.parquet(tables_path(tables_dir, "benchmark")))
