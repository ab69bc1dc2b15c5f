"""Small Column helpers shared by every decoder.

All helpers are built-in Spark expressions, so decoding stays inside the JVM
and needs no Python worker.  ANSI mode is assumed: every conversion goes
through a digit check first, then ``try_cast``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip/str.split see it (Unicode White_Space).
WS = r"(?U)\s+"
WS_CHARACTERS = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing whitespace, including CR, tabs and Unicode spaces."""
    return F.btrim(c, F.lit(WS_CHARACTERS))


def tokens(c: Column) -> Column:
    """Whitespace-separated tokens of an already trimmed text; empty text gives []."""
    # Spark prepares a pattern anew for each text that it splits, but not for a single character.
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(F.regexp_replace(c, WS, " "), " "))


def sl(c: Column, start: int, stop: int | None = None) -> Column:
    """Zero-based, end-exclusive slice ``c[start:stop]`` as in Python."""
    if stop is None:
        return F.substring(c, start + 1, 1 << 30)
    return F.substring(c, start + 1, stop - start)


def is_num(c: Column) -> Column:
    """True when ``c`` is a non-empty run of ASCII digits; never NULL."""
    return F.coalesce(c.rlike(r"^[0-9]+$"), F.lit(False))


def to_int(c: Column) -> Column:
    return F.when(is_num(c), c.try_cast("int"))


def to_long(c: Column) -> Column:
    return F.when(is_num(c), c.try_cast("bigint"))


def to_double(c: Column) -> Column:
    return F.when(is_num(c), c.try_cast("double"))


def no_neg_zero(c: Column) -> Column:
    """Turn -0.0 into 0.0 so signs never show on zero."""
    return c + F.lit(0.0)


def last_non_null(arr: Column) -> Column:
    """Last non-null element of an array, NULL when there is none."""
    return F.try_element_at(F.filter(arr, lambda x: x.isNotNull()), F.lit(-1))


def nullif_empty(c: Column) -> Column:
    return let(c, lambda text: F.when(text != "", text))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions inside higher-order functions are interpreted and never share
    subexpressions, so a value referenced several times would be recomputed
    each time.  Here it is the start value of an aggregation over nothing, whose
    last step is ``body``; unlike a ``transform``, that copies no result.
    """
    return F.aggregate(F.array().cast("array<int>"), value, lambda bound, _: bound, body)


def built_once(build: Callable) -> Callable:
    """Keep what a function of plain arguments builds from columns, for as long as the JVM lives.

    A large expression takes thousands of calls into the JVM, which is seconds for every
    query that uses it.  Columns are not bound to a table, so they serve any number.
    """
    kept: dict = {}
    home = None

    @functools.wraps(build)
    def cached(*args):
        nonlocal home
        if SparkContext._jvm is not home:
            kept.clear()
            home = SparkContext._jvm
        if args not in kept:
            kept[args] = build(*args)
        return kept[args]

    return cached
