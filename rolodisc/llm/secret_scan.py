"""Detect secrets: strings that match known patterns, and long strings that appear random.

Every long run of base64 characters is a *candidate* and goes through a battery of randomness tests.
A candidate is reported unless the tests reject randomness, clearing it as ordinary text. Clearing a
real key would leak it, so the Benjamini-Hochberg procedure controls the false discovery rate of
cleared candidates across the corpus. Each length bucket has its own threshold and rate, because the
tests have little power on short strings but decisively reject long ordinary ones.

The scan uses only column expressions, shuffles no text, and computes the thresholds from a
fixed-size histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolodisc.llm.expressions import locate_matches
from rolodisc.llm.randomness import randomness_tests
from rolodisc.llm.rows import named, text_or_empty
from rolodisc.sources.scratch import stage

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Known secret formats: (regex, capture group holding the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = [*SECRET_PATTERNS, RANDOM]
LENGTH_CLASSES_PER_DOUBLING = 2
# The histogram rounds p-values up to a log-scale grid with this many bins per power of ten.
STEPS_PER_DECADE = 100
SMALLEST_P_VALUE = 1e-15


def scan_secrets(
    documents: DataFrame,
    keep_columns: Sequence[str] = ("doc_id",),
    min_length: int = 20,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return ``keep_columns`` and ``spans``, an array of (``kind``, ``start``, ``end``) structs.

    A span covers a full match, with code point offsets and an exclusive end. Spans are sorted by
    start, then in ``KINDS`` order, and spans of different kinds may overlap. Null or empty text has
    no spans. ``false_discovery_rate`` applies to clearing candidates of ``min_length`` characters,
    and is divided by four each time the length doubles. Each candidate occurrence counts as a test.
    """
    text = text_or_empty()
    passthrough = [name for name in keep_columns if name.lower() != "spans"]
    candidates = F.transform(
        locate_matches(text, f"[A-Za-z0-9+/_-]{{{max(min_length, 2)},}}={{0,2}}"),
        lambda match: _test_match_randomness(match, min_length),
    )
    pattern_spans = F.concat(
        *(_find_pattern_spans(text, kind) for kind in SECRET_PATTERNS)
    )
    aliased = [
        column.alias(f"kept_{index}")
        for index, column in enumerate(named(documents, passthrough))
    ]
    scanned = stage(
        documents.select(
            *aliased, pattern_spans.alias("shaped"), candidates.alias("candidates")
        )
    )

    test_results = scanned.select(F.inline("candidates"))
    thresholds = clearance_thresholds(test_results, false_discovery_rate)
    threshold_map = F.map_from_entries(
        F.collect_list(F.struct("length_class", "evidence"))
    )
    flagged_candidates = F.filter(
        "candidates",
        lambda result: F.coalesce(
            result.evidence < F.col("needed")[result.length_class], F.lit(True)
        ),
    )
    spans = F.transform(
        F.sort_array(F.concat("shaped", flagged_candidates["span"])),
        lambda span: F.struct(
            F.lit(KINDS)[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return scanned.withColumn("needed", thresholds.agg(threshold_map).scalar()).select(
        *(F.col(f"kept_{index}").alias(name) for index, name in enumerate(passthrough)),
        spans.alias("spans"),
    )


def clearance_thresholds(test_results: DataFrame, base_fdr: float) -> DataFrame:
    """Return the minimum ``evidence`` that clears a candidate in each ``length_class``, if any.

    ``evidence`` is a p-value's bin on the negative log scale. The Benjamini-Hochberg threshold is
    the largest p-value that is at most the class's false discovery rate times the fraction of its
    tests with an equal or smaller p-value.
    """
    class_window = Window.partitionBy("length_class")
    rank = F.sum("count").over(class_window.orderBy(F.desc("evidence")))
    cumulative_fraction = rank / F.sum("count").over(class_window)
    class_fdr = base_fdr / F.pow(
        F.lit(4), F.col("length_class") / LENGTH_CLASSES_PER_DOUBLING
    )
    p_value = F.pow(F.lit(10), -F.col("evidence") / STEPS_PER_DECADE)
    return (
        test_results.groupBy("length_class", "evidence")
        .count()
        .withColumn("clears", p_value <= class_fdr * cumulative_fraction)
        .filter("clears")
        .groupBy("length_class")
        .agg(F.min("evidence").alias("evidence"))
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    pattern, group, min_length = SECRET_PATTERNS[kind]
    matches = F.filter(
        locate_matches(text, pattern),
        lambda match: F.length(F.regexp_extract(match.value, pattern, group))
        >= min_length,
    )
    return F.transform(matches, lambda match: _span(match, kind))


def _test_match_randomness(match: Column, min_length: int) -> Column:
    value = F.rtrim(match.value, F.lit("="))
    log_length_ratio = F.log2(F.length(value) / min_length)
    p_value = F.greatest(randomness_tests(value)["p_value"], F.lit(SMALLEST_P_VALUE))
    return F.struct(
        _span(match, RANDOM).alias("span"),
        F.floor(log_length_ratio * LENGTH_CLASSES_PER_DOUBLING).alias("length_class"),
        F.floor(-F.log10(p_value) * STEPS_PER_DECADE).alias("evidence"),
    )


def _span(match: Column, kind: str) -> Column:
    end = match.start + F.length(match.value)
    return F.struct(
        match.start.alias("start"),
        F.lit(KINDS.index(kind)).alias("rank"),
        end.alias("end"),
    )
