"""Test quality metrics, and the policies and ablations computed from their failure bitmasks."""

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from rolodisc.llm import jobs
from rolodisc.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    RULES,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
    measure,
    rule_mask,
)
from tests.llm.corpus import generate_text
from tests.support import assert_rows

CLEAN_TEXT = generate_text(1, words=100)
WORDS = CLEAN_TEXT.split()
# Deliberately low-quality texts, keyed by the rule each should fail.
FAILING_TEXT_BY_RULE = {
    "too_short": " ".join(WORDS[-49:]),
    "repeated_phrases": " ".join(WORDS[-30:] * 3),
    "odd_word_length": " ".join(word * 4 for word in WORDS),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": CLEAN_TEXT + "\nMenu." * 4,
    "doubled_words": " ".join(f"{word} {word}" for word in WORDS),
    "dominant_word": " spam ".join(WORDS),
    "few_real_words": " -- ".join(WORDS),
    "shouting": CLEAN_TEXT.upper(),
    "garbled": CLEAN_TEXT.replace("wh", "\N{REPLACEMENT CHARACTER}"),
    "many_digits": " ".join(f"2024{word}" for word in WORDS),
    "mostly_bullets": "- " + CLEAN_TEXT.replace(". ", ".\n- "),
    "trailing_off": CLEAN_TEXT.replace(". ", "...\n"),
    "unclosed_lines": CLEAN_TEXT.replace(".", "\n"),
}


@search(deadline=None)
@given(
    st.lists(st.sampled_from([*"  \n\n\r\t\x0c\xa0#|😀", "a ", "b ", "é "])).map(
        "".join
    )
)
def test_metrics_match_reference(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        start + k
        for start, x in enumerate(trigrams)
        if trigrams.count(x) > 1
        for k in range(3)
    }
    assert measure(text)[:5] == (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
    )


def test_each_rule_flags_violations_and_passes_clean_text(documents):
    min_length_text = " ".join(WORDS[-50:])
    metrics_df = compute_quality_metrics(
        documents([*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT, min_length_text])
    )
    *failure_masks, clean_mask, boundary_mask = [
        row.failures for row in metrics_df.orderBy("doc_id").collect()
    ]
    assert list(FAILING_TEXT_BY_RULE) == list(RULES)
    assert [
        rule for rule, mask in zip(RULES, failure_masks) if not mask & rule_mask([rule])
    ] == []
    assert clean_mask == boundary_mask == 0


@pytest.fixture
def ledger(spark):
    failed_rules = [
        [],
        ["too_short"],
        ["shouting"],
        ["shouting"],
        ["shouting", "garbled"],
        ["many_digits"],
        ["many_digits", "trailing_off"],
    ]
    return spark.createDataFrame(
        list(enumerate(map(rule_mask, failed_rules))), "id long, failures long"
    )


def test_policies_require_only_failure_bitmask(ledger):
    assert_rows(apply_policy(ledger).filter("kept").select("id"), [(0,), (5,)])
    dropped_df = apply_policy(ledger, BASE_POLICY).filter("NOT kept")
    assert_rows(dropped_df.select("id", "policy_version"), [(1, "1")])
    comparison_df = compare_policies(ledger, BASE_POLICY, PROSE_POLICY).drop("failures")
    assert_rows(comparison_df, [(True, True, 2), (True, False, 4), (False, False, 1)])


def test_ablation_reports_impact_per_rule(ledger):
    assert_rows(
        ablate_rules(ledger).filter("failed > 0"),
        [
            ("too_short", 1, 1, 0),
            ("shouting", 3, 2, 0),
            ("garbled", 1, 0, rule_mask(["shouting"])),
            ("many_digits", 2, 1, 0),
            ("trailing_off", 1, 1, rule_mask(["many_digits"])),
        ],
    )


def test_quality_verdicts_match_labels(spark, generated_dir):
    labels_df = jobs.read_table(spark, generated_dir, "labels")
    rows = (
        jobs.quality_verdicts(spark, generated_dir).join(labels_df, "doc_id").collect()
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    match_counts = Counter(
        row.kept == bool(row.quality) for row in rows if not row.base_failed
    )
    assert match_counts[True] > 0.99 * match_counts.total()
