"""Tests that quotient filter counts are exact and deduplication matches grouping by full text."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rolodisc import llm
from rolodisc.jobs import expected_sql
from rolodisc.llm import exact_dedup, jobs
from rolodisc.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from rolodisc.llm.quotient_filter import QuotientFilter
from rolodisc.operators import joins
from tests.support import assert_rows, collect_rows

TEXTS = (
    [f"text {n % 70}" for n in range(100)]
    + ["hot"] * 60
    + ["Hot", "hot ", "é", "é", "", None]
)


def run_reference_sql(df):
    with duckdb.connect() as connection:
        connection.register("documents", df.toArrow())
        return pa.table(connection.sql(expected_sql(llm)["exact_duplicates"]))


@search(deadline=None)
@given(st.data(), st.integers(0, 60))
def test_merging_filters_preserves_fingerprint_counts(data, num_bits):
    fingerprint_strategy = st.integers(0, 2**num_bits - 1) | st.integers(
        0, min(7, 2**num_bits - 1)
    )
    entry_strategy = st.tuples(
        fingerprint_strategy, st.integers(1, 3) | st.integers(1, 2**40)
    )
    partitions = data.draw(
        st.lists(
            st.lists(entry_strategy, min_size=1, max_size=60), min_size=1, max_size=4
        )
    )
    filters = [
        QuotientFilter.build(*np.array(partition).T, num_bits)
        for partition in partitions
    ]
    expected = Counter()
    for fingerprint, count in sum(partitions, []):
        expected[fingerprint] += count
    assert list(zip(*QuotientFilter.merge(filters, num_bits).entries())) == sorted(
        expected.items()
    )


def test_filter_is_smaller_than_raw_fingerprints():
    fingerprints = np.random.default_rng(0).integers(2**24, size=50_000)
    quotient_filter = QuotientFilter.build(fingerprints, np.ones_like(fingerprints), 24)
    serialized = (
        quotient_filter.occupied
        + quotient_filter.run_ends
        + quotient_filter.counters
        + quotient_filter.slots
    )
    assert len(serialized) < 2 * len(fingerprints)


def test_job_matches_reference_sql(spark, generated_dir):
    result = jobs.exact_duplicates(spark, generated_dir).toArrow()
    expected = run_reference_sql(jobs.read_table(spark, generated_dir, "documents"))
    assert result.schema.names == expected.schema.names
    assert_rows(result, expected)
    assert not all(result["kept"].to_pylist())


@pytest.mark.parametrize("spare_bits", [-6, 0])
def test_fingerprint_collisions_are_resolved_by_content(
    documents, as_if_large, spare_bits
):
    df = documents(TEXTS, partitions=5)
    expected = run_reference_sql(df)
    assert_rows(find_exact_duplicates(df, spare_bits), expected)
    retained_ids = [
        (doc_id,)
        for doc_id, _, _, is_retained, _ in collect_rows(expected)
        if is_retained
    ]
    assert_rows(drop_exact_duplicates(df, spare_bits).select("doc_id"), retained_ids)


def test_groups_are_unchanged_when_candidates_exceed_broadcast_limit(
    documents, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    df = documents(TEXTS)
    assert_rows(find_exact_duplicates(df), run_reference_sql(df))


def test_digest_collision_raises_error(documents, monkeypatch):
    def with_constant_digest(df):
        return df.withColumn("text_sha256", F.lit("0" * 64))

    monkeypatch.setattr(exact_dedup, "_with_digest", with_constant_digest)
    with pytest.raises(Exception, match="different texts share a digest"):
        find_exact_duplicates(documents(["one", "other"])).collect()
