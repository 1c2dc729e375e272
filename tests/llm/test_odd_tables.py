"""Tests that every job and filter behaves as documented on edge-case rows and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from rolodisc.llm import jobs
from rolodisc.llm.exact_dedup import drop_exact_duplicates
from rolodisc.llm.language import filter_by_language
from rolodisc.llm.mixing import Mixture, mix_sources
from rolodisc.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    odd_documents,
    write_corpus,
)

ROWS = odd_documents()
PER_ROW_JOBS = """page_texts quality_verdicts document_languages document_secrets
    document_token_counts exact_duplicates near_duplicates quality_scores""".split()
JOBS = [*PER_ROW_JOBS, "source_schedule", "packed_pieces", "quality_rule_ablation"]
FILTERS = {
    "language": lambda df: filter_by_language(df, jobs.learn_languages(df)),
    "exact": drop_exact_duplicates,
    "near": drop_near_duplicates,
    "mix": lambda df: mix_sources(df, Mixture({}, pool_share=1)),
}


def run_all_jobs(spark, corpus_dir):
    def run_job(name):
        if name in FILTERS:
            return FILTERS[name](
                jobs.read_table(spark, corpus_dir, "documents")
            ).toArrow()
        return getattr(jobs, name)(spark, corpus_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in [*JOBS, *FILTERS]}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    futures = run_all_jobs(spark, write_corpus(tmp_path_factory.mktemp("odd"), ROWS))
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    futures = run_all_jobs(spark, write_corpus(tmp_path_factory.mktemp("empty"), []))
    return lambda name: futures[name].result()


def rows_with_id(table, doc_id):
    return [
        row for row in table.to_pylist() if row.pop(table.schema.names[0]) == doc_id
    ]


@pytest.mark.parametrize("name", [*JOBS, *FILTERS])
def test_empty_input_returns_no_rows_with_same_schema(odd, empty, name):
    assert empty(name).num_rows == 0
    assert empty(name).schema.names == odd(name).schema.names
    assert empty(name).schema.types == odd(name).schema.types


@pytest.mark.parametrize("job", JOBS)
def test_extra_input_columns_are_excluded_from_output(odd, job):
    assert len(set(odd(job).schema.names)) == odd(job).num_columns
    assert not any("extra" in row.values() for row in odd(job).to_pylist())


@pytest.mark.parametrize("job", PER_ROW_JOBS)
def test_returns_one_result_per_row_and_treats_null_as_empty(odd, job):
    result = odd(job)
    assert Counter(result.column(0).to_pylist()) == Counter(row[0] for row in ROWS)
    first, *duplicates = rows_with_id(result, 0)
    assert duplicates == [first, first]
    (null_row,), (empty_row,) = rows_with_id(result, 30), rows_with_id(result, 31)
    ignored_fields = dict.fromkeys(["held_out", "url", "kept"])
    assert null_row | ignored_fields == empty_row | ignored_fields


@pytest.mark.parametrize(
    "job, expected",
    [
        ("page_texts", {"text": "", "n_chars": 0}),
        (
            "quality_verdicts",
            {"n_words": 0, "base_failed": True, "kept": False, "failures": 1},
        ),
        ("document_languages", {"lang_pred": "und", "score": 0}),
        ("document_secrets", {"spans": "", "n_hex": 0}),
        ("document_token_counts", {"n_bytes": 0, "n_tokens": 0, "over_limit": False}),
        ("exact_duplicates", {"keep_id": 31, "group_size": 3, "kept": False}),
        ("near_duplicates", {"fingerprint": "0" * 16, "component_id": 30}),
        ("source_schedule", {"size": 1}),
        ("packed_pieces", {"start": 0, "length": 1, "doc_tokens": 1}),
    ],
)
def test_null_text_returns_expected_values(odd, job, expected):
    (row,) = rows_with_id(odd(job), 30)
    assert {name: row[name] for name in expected} == expected


def test_very_long_text_is_not_truncated(odd):
    text = next(row[1] for row in ROWS if row[0] == 35)
    assert rows_with_id(odd("page_texts"), 35)[0]["text"] == text
    assert rows_with_id(odd("quality_verdicts"), 35)[0]["n_words"] == 180_000
    assert rows_with_id(odd("document_languages"), 35)[0]["lang_pred"] == "en"
    assert rows_with_id(odd("document_token_counts"), 35)[0]["n_pre_tokens"] == 180_000
    assert 0 <= rows_with_id(odd("quality_scores"), 35)[0]["score"] <= 1
    pieces = rows_with_id(odd("packed_pieces"), 35)
    assert sum(piece["length"] for piece in pieces) == pieces[0]["doc_tokens"] > 180_000


def test_scheduling_deduplicates_rows_but_packing_does_not(odd):
    assert odd("source_schedule").num_rows == len(set(ROWS))
    assert odd("packed_pieces")["start"].to_pylist().count(0) == len(ROWS)


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_input_rows_unchanged(odd, name):
    assert odd(name).schema.names == [*DOCUMENTS_SCHEMA.names, *CONFLICTING_COLUMNS]
    for row in odd(name).to_pylist():
        assert tuple(row.values())[:4] in ROWS
        assert all(row[column] == "extra" for column in CONFLICTING_COLUMNS)


def test_filters_retain_expected_edge_case_rows(odd):
    def count_retained_rows(name):
        return Counter(tuple(row.values())[:4] for row in odd(name).to_pylist())

    labelled_prose = Counter(row for row in ROWS if row[2] and len(row[1] or "") > 100)
    assert labelled_prose <= count_retained_rows("language")
    assert not any(
        row[0] in (30, 31, 32, 33) or row[1] is None
        for row in count_retained_rows("language")
    )
    assert count_retained_rows("mix") == Counter(set(ROWS))

    exact_duplicates = {
        ROWS[3],
        (None, ROWS[2][1], "es", "b"),
        (30, None, "en", "a"),
        (None,) * 4,
    }
    assert count_retained_rows("exact") == Counter(set(ROWS) - exact_duplicates)
    near_duplicates = {row for row in ROWS if row[0] in (31, 32, 2**63 - 1)}
    near_duplicates |= {row for row in exact_duplicates if row[0] is None}
    assert count_retained_rows("near") == Counter(set(ROWS) - near_duplicates)
