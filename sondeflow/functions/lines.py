"""Bulletin text to routed lines, and the file time of a bulletin.

A bulletin is split on newlines, each line trimmed and blank lines dropped;
the remaining lines are numbered from 0.  Each line is tagged with the active
part (``A`` after an ``XXAA`` line, ``B`` after an ``XXBB`` line, counting
only lines 2 and later) and routed to exactly one kind, the first that
applies in this order:

 1. ``serial``       line 0, whatever it holds
 2. ``wmo_header``   line 1, whatever it holds
 3. ``position``     starts with XXAA or XXBB
 4. ``system``       starts with 31313
 5. ``mission``      starts with 61616
 6. ``remarks``      starts with 62626
 7. ``mandatory``    Part A, only five-digit groups, a multiple of three
 8. ``tropopause``   Part A, starts with 88
 9. ``max_wind``     Part A, starts with 77 or 66
10. ``sig_temp``     Part B, only five-digit groups, a multiple of two
11. ``sig_wind``     Part B, starts with 21212
12. ``other``        anything else

Wrapped lines are never rejoined, and level groups that share a line with a
part header are not read; this keeps the long-standing behaviour of the
archive's decoder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .core import let, tokens, trim_ws


def normalize_newlines(message: Column) -> Column:
    """CRLF and lone CR become LF; nothing else changes."""
    return F.regexp_replace(message, r"\r\n|\r", "\n")


#: A line end with the whitespace and the blank lines around it.
LINE_END = r"(?U)[^\S\r\n]*+[\r\n]\s*"


def split_lines(message: Column) -> Column:
    """array<string> of trimmed, non-blank lines (NULL for a NULL message)."""
    text = trim_ws(message)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, LINE_END, -1))


def file_name(uri: Column) -> Column:
    """Last path segment of a URI, query and fragment removed."""
    path = F.regexp_replace(uri, r"[?#].*$", "")
    return F.substring_index(path, "/", -1)


def file_time(uri: Column) -> Column:
    """struct<filename, has_dot, message_date>.

    The time is the second-to-last dot-separated piece of the file name, read
    as ``yyyyMMddHHmm`` in UTC: exactly 12 ASCII digits forming a real time,
    else NULL.  A name without a dot cannot be dated at all (``has_dot``
    false), which the decoder treats as fatal.
    """
    name = file_name(uri)
    pieces = F.split(name, r"\.", -1)
    has_dot = F.coalesce(F.size(pieces) >= 2, F.lit(False))
    stamp = F.when(has_dot, F.element_at(pieces, -2))
    ok = F.coalesce(stamp.rlike(r"^[0-9]{12}$"), F.lit(False))

    def part(a: int, b: int) -> Column:
        return F.substring(stamp, a + 1, b - a).cast("int")

    ts = F.when(
        ok,
        F.try_make_timestamp(
            part(0, 4), part(4, 6), part(6, 8), part(8, 10), part(10, 12),
            F.lit(0), F.lit("UTC"),
        ),
    )
    return F.struct(
        name.alias("filename"), has_dot.alias("has_dot"), ts.alias("message_date")
    )


def _all_five_digit(line: Column) -> Column:
    """The trimmed line is whitespace-separated groups of exactly five ASCII digits."""
    return line.rlike(r"(?U)^[0-9]{5}(\s+[0-9]{5})*$")


def routed_lines(lines: Column) -> Column:
    """array<struct<line_no, line, t, part, kind>> for an array of trimmed lines."""
    # Active part of each line as one letter, ``-`` before any: the latest mark so far, carried forward.
    parts = F.aggregate(
        lines,
        F.lit(""),
        lambda seen, x: F.concat(
            seen,
            F.when((F.length(seen) >= 2) & x.startswith("XXAA"), F.lit("A"))
            .when((F.length(seen) >= 2) & x.startswith("XXBB"), F.lit("B"))
            .when(seen == "", F.lit("-")).otherwise(F.substring(seen, -1, 1))),
    )
    return let(parts, lambda p: F.transform(lines, lambda x, i: _tag(p, x, i)))


def _tag(parts: Column, x: Column, i: Column) -> Column:
    letter = F.substring(parts, i + 1, F.lit(1))
    return let(tokens(x), lambda t: let(F.when(letter != "-", letter), lambda part: _classify(x, i, part, t)))


def _classify(x: Column, i: Column, part: Column, t: Column) -> Column:
    n = F.size(t)
    digits = _all_five_digit(x)
    kind = (
        F.when(i == 0, F.lit("serial"))
        .when(i == 1, F.lit("wmo_header"))
        .when(x.startswith("XXAA") | x.startswith("XXBB"), F.lit("position"))
        .when(x.startswith("31313"), F.lit("system"))
        .when(x.startswith("61616"), F.lit("mission"))
        .when(x.startswith("62626"), F.lit("remarks"))
        .when((part == "A") & (n % 3 == 0) & digits, F.lit("mandatory"))
        .when((part == "A") & x.startswith("88"), F.lit("tropopause"))
        .when((part == "A") & (x.startswith("77") | x.startswith("66")), F.lit("max_wind"))
        .when((part == "B") & (n % 2 == 0) & digits, F.lit("sig_temp"))
        .when((part == "B") & x.startswith("21212"), F.lit("sig_wind"))
        .otherwise(F.lit("other"))
    )
    return F.struct(
        i.alias("line_no"), x.alias("line"), t.alias("t"),
        part.alias("part"), kind.alias("kind"),
    )


def of_kind(routed: Column, *kinds: str) -> Column:
    return F.filter(routed, lambda l: l["kind"].isin(*kinds))
