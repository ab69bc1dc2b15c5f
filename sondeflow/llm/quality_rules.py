"""Quality rules for documents as a short-circuit cascade of Spark expressions.

Rules are conditions on a text or on measures of it that reject a document.
How often each rule rejects and how long it takes, its measures included, are
found on a small sample; rules then run in order of rejections per second.  A
document is not tested further once a rule has rejected it, and where only the
verdict is wanted, it is not measured further either.  The order changes the
cost, never the verdict.
"""

from __future__ import annotations

import re
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.decode import keep_rows
from ..session import materialize, tables_path

#: Rows, on average, on which the cost and selectivity of the rules are measured.
SAMPLE_ROWS = 2000
SPACE = r"[ \t-\r]"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a Spark SQL condition over ``text`` and the measures; null counts as false."""

    name: str
    rejects: str


#: Limits follow the usual web-text filters; on text they see as clean they reject almost nothing.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated phrases", "n_repeat_words > 0.3 * n_words"),
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("exclamations", "regexp_count(text, '[!?]') > 0.3 * n_words"),
    Rule("capitals", "regexp_count(text, '\\\\p{Lu}{2}') > 0.5 * n_words"),
    Rule("few letters", "regexp_count(text, '\\\\p{L}') < 0.5 * word_chars"),
)


#: Documents that fail one of these are not judged by other rules.
BASE_RULES = (
    Rule("too short", "n_words < 50"),
    Rule("mostly repeated", "100 * n_repeat_words > 50 * n_words"),
)
MEASURES = ("word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _with_words(docs: DataFrame) -> DataFrame:
    """Add the words of ``text`` as ``_w``, and ``n_words``."""
    d = docs.withColumn("_w", F.filter(F.split(F.coalesce("text", F.lit("")), SPACE + "+"), lambda w: w != ""))
    return d.withColumn("n_words", F.size("_w").cast("long"))


def _with_measures(d: DataFrame, names: set[str], wanted: Column | None = None) -> DataFrame:
    """Add the named measures to rows with words; where ``wanted`` is false, they are null and nothing is computed.

    Words in repeated three-word windows are found by sorting the windows'
    hashes, with the window's position in the low bits, and looking at neighbours.
    """
    def add(d: DataFrame, name: str, value: Column) -> DataFrame:
        return d.withColumn(name, value if wanted is None else F.when(wanted, value))

    if "word_chars" in names:
        d = add(d, "word_chars", F.length(F.array_join("_w", "")).cast("long"))
    if "n_symbols" in names:
        d = add(d, "n_symbols", F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"))
    if names & {"n_lines", "n_dup_lines"}:
        d = add(d, "_l", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
        d = add(d, "n_lines", F.coalesce(F.size("_l"), F.lit(0)).cast("long"))
        d = add(d, "n_dup_lines", F.coalesce(F.size("_l") - F.size(F.array_distinct("_l")), F.lit(0)).cast("long")).drop("_l")
    if "n_repeat_words" in names:
        d = add(d, "_h", F.expr("""
            CASE WHEN size(_w) < 4 THEN CAST(array() AS array<bigint>)
                 ELSE transform(sequence(0, size(_w) - 3), i -> xxhash64(_w[i], _w[i + 1], _w[i + 2])) END"""))
        d = d.withColumn("_bits", F.length(F.bin(F.size("_w"))))
        d = d.withColumn("_s", F.sort_array(F.expr(
            "transform(_h, (h, i) -> shiftleft(shiftright(h, _bits), _bits) | CAST(i AS bigint))")))
        d = d.withColumn("_m", F.expr("CAST(shiftleft(1L, _bits) - 1 AS bigint)"))
        d = d.withColumn("_p", F.expr("""
            filter(_s, (x, k) -> (k > 0 AND _h[int(x & _m)] = _h[int(_s[greatest(k - 1, 0)] & _m)])
                              OR (k < size(_s) - 1 AND _h[int(x & _m)] = _h[int(_s[least(k + 1, size(_s) - 1)] & _m)]))"""))
        d = d.withColumn("_q", F.expr("transform(_p, x -> int(x & _m))"))
        d = add(d, "n_repeat_words", F.expr(
            "CAST(size(array_distinct(concat(_q, transform(_q, x -> x + 1), transform(_q, x -> x + 2)))) AS bigint)"))
        d = d.drop("_h", "_bits", "_s", "_m", "_p", "_q")
    return d


def measure(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` of the whole ``text``."""
    return _with_measures(_with_words(docs), set(MEASURES)).drop("_w")


def _needs(rule: Rule) -> set[str]:
    return set(re.findall(r"\w+", rule.rejects)) & set(MEASURES)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample of about ``sample_rows`` rows of ``docs(text)``.

    The sample is drawn before anything is measured, so only its own rows move.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = _with_words(materialize(docs.select("text").sample(share, seed=1).coalesce(8), "rule-sample"))

    def run(rule: Rule) -> tuple[int, float]:
        job = _with_measures(sample, _needs(rule)).agg(F.count_if(F.expr(rule.rejects)))
        seconds = []
        # The first run also compiles the rule.
        for _ in range(2):
            start = time.perf_counter()
            rejected = job.first()[0]
            seconds.append(time.perf_counter() - start)
        return rejected, min(seconds)

    idle = run(Rule("idle", "n_words < 0"))[1]
    found = {rule.name: run(rule) for rule in rules}
    cost = {name: max(seconds - idle, 1e-3) for name, (_, seconds) in found.items()}
    return sorted(rules, key=lambda rule: (-found[rule.name][0] / cost[rule.name], cost[rule.name]))


def rejected_by(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a row, null if none does; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.rejects), rule.name).otherwise(verdict)
    return verdict


def good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, with all their columns.

    A measure is taken just before the first rule that needs it, of the
    documents that no earlier rule has rejected.
    """
    # The row travels as one column, so its columns may have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    d = _with_words(rows).withColumn("_open", F.lit(True))
    measured: set[str] = set()
    for rule in order_rules(docs, BASE_RULES + tuple(rules)):
        d = _with_measures(d, _needs(rule) - measured, F.col("_open"))
        measured |= _needs(rule) | ({"n_lines", "n_dup_lines"} if _needs(rule) & {"n_lines", "n_dup_lines"} else set())
        d = d.withColumn("_open", F.col("_open") & ~F.coalesce(F.expr(rule.rejects), F.lit(False)))
    return keep_rows(d.select("row", "_open"), F.col("_open")).select("row.*")


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept``, one row per input row.  ``base_failed`` marks texts of
    fewer than 50 words, null and empty ones included, and texts more than half
    of whose words stand in repeated three-word windows; the cascade sees only
    the others.
    """
    base = F.expr(" OR ".join(f"({rule.rejects})" for rule in BASE_RULES))
    return measure(docs.select("doc_id", "text")).withColumn("base_failed", base).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(rejected_by(order_rules(docs, rules)).isNull()).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of the ``documents`` table."""
    return quality_verdicts(spark.read.parquet(tables_path(tables_dir, "documents")))


#: The measures that :func:`document_quality` returns, in DuckDB SQL.
DOCUMENT_MEASURES_SQL = r"""
WITH w AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(range(1, len(w) - 1),
                          lambda i: {'i': i, 't': w[i] || ' ' || w[i + 1] || ' ' || w[i + 2]}), recursive := true)
    FROM w
), repeated AS (
    SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, t) AS n FROM windows
), covered AS (
    SELECT doc_id, count(DISTINCT i + k) AS n FROM repeated, (VALUES (0), (1), (2)) AS k(k) WHERE n > 1 GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM w)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT w.doc_id, len(w) AS n_words, length(array_to_string(w, '')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       len(w) < 50 OR 100 * coalesce(covered.n, 0) > 50 * len(w) AS base_failed
FROM w LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
"""
