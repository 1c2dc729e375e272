"""Substring search with LIKE-style wildcards.

A search term acts as the LIKE pattern ``%term%``. ``%`` matches any sequence of characters, ``_``
matches one code point, and a backslash escapes any following character, even the trailing ``%``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prepare_term(term: Column) -> Column:
    """Precompute a term's match strategy: ``min_length`` only, ``regex``, or literal ``text``."""
    is_wildcard_only = term.rlike(r"\A[%_]*\z")
    return F.struct(
        term.alias("text"),
        F.when(is_wildcard_only, F.length(F.replace(term, F.lit("%")))).alias(
            "min_length"
        ),
        F.when(~is_wildcard_only & term.rlike(r"[%_\\]"), _as_regex(term)).alias(
            "regex"
        ),
    )


def contains_term(value: Column, term: Column) -> Column:
    """Return whether the value contains a prepared term (case-sensitive), or null on null input."""
    return (
        F.when(term["min_length"].isNotNull(), F.length(value) >= term["min_length"])
        .when(term["regex"].isNotNull(), F.rlike(value, term["regex"]))
        .otherwise(F.contains(value, term["text"]))
    )


def literal_runs(term: Column) -> Column:
    """Extract the literals between a term's wildcards. Every matching value contains them all."""
    parts = F.regexp_extract_all(
        _with_trailing_wildcard(term), F.lit(r"(?s)(?:[^%_\\]++|\\.)++"), 0
    )
    return F.transform(parts, lambda part: F.regexp_replace(part, r"(?s)\\(.)", "$1"))


def _with_trailing_wildcard(term: Column) -> Column:
    return F.concat(term, F.lit("%"))


def _as_regex(term: Column) -> Column:
    """Convert a search term to a regex for ``rlike``.

    Spark's built-in LIKE rejects a backslash before an ordinary character, and backtracks
    exponentially in the number of ``%``. Here each segment is an atomic group that commits to its
    leftmost match.
    """
    quoted = F.regexp_replace(
        _with_trailing_wildcard(term), r"(?s)\\(.)|([^%_\\])", r"\\Q$1$2\\E"
    )
    segments = F.regexp_replace(
        F.regexp_replace(quoted, r"_(?!\\E)", "."), r"%(?!\\E)", ")(?>.*?"
    )
    return F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(r"\z)"))
