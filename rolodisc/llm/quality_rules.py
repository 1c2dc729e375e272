"""Filter documents by quality rules, using precomputed metrics to make policy changes cheap.

``compute_quality_metrics`` scans the texts once and returns their metrics and a bitmask of failed
rules. Once that narrow table is stored, applying any policy version, comparing two versions and
measuring each rule's impact need only bitwise operations on it.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodisc.llm.features import code_points
from rolodisc.llm.rows import map_texts

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
BULLETS = tuple(mark.encode() for mark in ("- ", "* ", "•", "‣", "◦"))
ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))
CLOSING_MARKS = tuple(mark.encode() for mark in ".!?\"'):”’»。！？")
# In space-joined words, matches each word made up only of non-letter ASCII characters.
_WORD_WITHOUT_LETTER = re.compile(rb" [^ A-Za-z\x80-\xff]++(?= )")


class Measurements(NamedTuple):
    """Per-document counts. Words are split on ASCII whitespace, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_doubled_words: int
    n_top_word: int
    n_letterless_words: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_garbled: int
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_closed_lines: int


# Failure condition for each rule. Append only: a rule's position is its bit in stored bitmasks.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 40 * n_lines",
    "doubled_words": "100 * n_doubled_words > 20 * n_words",
    "dominant_word": "100 * n_top_word > 30 * n_words",
    "few_real_words": "100 * n_letterless_words > 25 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "garbled": "100 * n_garbled > word_chars",
    "many_digits": "100 * n_digits > 25 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "unclosed_lines": "100 * n_closed_lines < 12 * n_lines",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Keep a document that fails no ``fatal`` rule and at most ``tolerance`` ``minor`` rules."""

    version: str
    fatal: int
    minor: int = 0
    tolerance: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_failures = F.bit_count(failures.bitwiseAND(self.minor))
        return (failures.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerance
        )

    def without(self, mask: int) -> Policy:
        return replace(self, fatal=self.fatal & ~mask, minor=self.minor & ~mask)


_JUNK_RULES = rule_mask(
    """odd_word_length many_symbols repeated_lines doubled_words dominant_word few_real_words
    shouting garbled""".split()
)
_LAYOUT_RULES = rule_mask(
    ["many_digits", "mostly_bullets", "trailing_off", "unclosed_lines"]
)
BASE_POLICY = Policy("1", fatal=rule_mask(["too_short", "repeated_phrases"]))
PROSE_POLICY = Policy(
    "2", BASE_POLICY.fatal | _JUNK_RULES, minor=_LAYOUT_RULES, tolerance=1
)


def compute_quality_metrics(
    documents: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns``, the ``Measurements`` fields and a ``failures`` bitmask for each row.

    Null or empty text has all-zero metrics and fails only ``too_short``. A metric exactly at a
    rule's threshold passes.
    """
    schema_ddl = ", ".join(f"{name} bigint" for name in Measurements._fields)
    metrics = map_texts(
        documents, "text", keep_columns, lambda texts: map(measure, texts), schema_ddl
    )
    bit_exprs = (
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return metrics.withColumn("failures", F.expr(" | ".join(bit_exprs)))


def apply_policy(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add ``kept``, which flags the rows that pass the policy, and ``policy_version``."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def ablate_rules(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """For each ``rule``, count rows that ``failed`` it and rows kept only without it (``rescued``).

    ``implied`` is the bitmask of the other rules that every failing row also fails, any of which
    makes this rule redundant. The metrics are pre-aggregated by failure bitmask.
    """
    failures = F.col("failures")
    bit = F.col("bit")
    row_count = F.col("count")
    ablations = [
        F.struct(
            F.lit(name).alias("rule"),
            F.lit(rule_mask([name])).cast("bigint").alias("bit"),
            policy.without(rule_mask([name])).keeps(failures).alias("kept_without"),
        )
        for name in RULES
    ]
    fails_rule = failures.bitwiseAND(bit) != 0
    is_newly_kept = F.col("kept_without") & ~policy.keeps(failures)
    return (
        metrics.groupBy("failures")
        .count()
        .select("*", F.inline(F.array(*ablations)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, row_count).otherwise(0)).alias("failed"),
            F.sum(F.when(is_newly_kept, row_count).otherwise(0)).alias("rescued"),
            F.bit_and(F.when(fails_rule, failures.bitwiseXOR(bit))).alias("implied"),
        )
    )


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count rows by ``kept_before`` and ``kept_after``, with the union of their failed rules."""
    failures = F.col("failures")
    kept_flags = old.keeps(failures).alias("kept_before"), new.keeps(failures).alias(
        "kept_after"
    )
    return metrics.groupBy(*kept_flags).agg(
        F.count("*").alias("documents"), F.bit_or(failures).alias("failures")
    )


def measure(text: str) -> Measurements:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    stripped_lines = [line.strip() for line in lines]
    unique_code_points, counts = np.unique(code_points(text), return_counts=True)
    char_counts = Counter(
        dict(zip(map(chr, unique_code_points.tolist()), counts.tolist()))
    )
    word_ids = _first_places(words)
    return Measurements(
        n_words=len(words),
        word_chars=len(text) - sum(char_counts[space] for space in WHITE_SPACE),
        n_symbols=sum(char_counts[symbol] for symbol in SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_words_in_repeated_windows(word_ids),
        n_doubled_words=sum(map(operator.eq, words, islice(words, 1, None))),
        n_top_word=int(np.bincount(word_ids).max(initial=0)),
        n_letterless_words=len(
            _WORD_WITHOUT_LETTER.findall(b" ".join([b"", *words, b""]))
        ),
        n_letters=sum(n for character, n in char_counts.items() if character.isalpha()),
        n_capitals=sum(
            n for character, n in char_counts.items() if character.isupper()
        ),
        n_digits=sum(n for character, n in char_counts.items() if character.isdigit()),
        n_garbled=char_counts["\N{REPLACEMENT CHARACTER}"] + char_counts["\N{NULL}"],
        n_lines=len(lines),
        n_bullet_lines=sum(line.startswith(BULLETS) for line in stripped_lines),
        n_ellipsis_lines=sum(line.endswith(ELLIPSES) for line in stripped_lines),
        n_closed_lines=sum(line.endswith(CLOSING_MARKS) for line in stripped_lines),
    )


def _first_places(words: list[bytes]) -> np.ndarray:
    """Encode each word as the index of its first occurrence."""
    return np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))


def _words_in_repeated_windows(word_ids: np.ndarray) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    if len(word_ids) < 4:
        return 0
    bigram_ids = np.unique(
        word_ids[:-2] * len(word_ids) + word_ids[1:-1], return_inverse=True
    )[1]
    trigram_ids = np.unique(
        bigram_ids * len(word_ids) + word_ids[2:], return_inverse=True
    )[1]
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
