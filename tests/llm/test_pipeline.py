"""Test that the corpus pipeline applies its stages in sequence."""

from collections import Counter

import corpus_pipeline
from rolodisc.llm import jobs
from rolodisc.sources.scratch import stage
from tests.llm.corpus import odd_documents, generate_text, write_corpus


def packed_ids(packed_df):
    return [
        x.doc_id
        for x in packed_df.filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, as_if_large):
    sources = ["hot"] * 4 + ["news", "books"]
    rows = [(n, generate_text(n, 600, "en"), "en", sources[n % 6]) for n in range(90)]
    rows += [(n, generate_text(n, 6000, "es"), "es", "hot") for n in (90, 91, 92)]
    rows += [(100, "1234 5678", None, "hot"), (101, rows[0][1], "en", "hot")]
    rows += [(102, rows[90][1] + " más", "es", "hot")]
    data_dir = write_corpus(tmp_path, rows)

    docs_df = jobs.read_table(spark, data_dir, "documents")
    ids_by_stage = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, apply_stage in filter_stages:
        result_df = apply_stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        ids_by_stage.append([row.doc_id for row in result_df.collect()])
        docs_df = stage(result_df)

    language_filtered_ids, exact_dedup_ids, near_dedup_ids, sampled_ids = ids_by_stage
    assert {row[0] for row in rows} - set(language_filtered_ids) == {100}
    assert set(language_filtered_ids) - set(exact_dedup_ids) == {0}
    assert set(exact_dedup_ids) - set(near_dedup_ids) == {102}
    dropped_by_source = Counter(
        row[3] for row in rows if row[0] in set(near_dedup_ids) - set(sampled_ids)
    )
    assert (
        dropped_by_source["hot"]
        > 10
        > dropped_by_source["news"] + dropped_by_source["books"]
    )
    assert (
        packed_ids(pack(spark, docs_df, data_dir)) == sampled_ids != sorted(sampled_ids)
    )


def test_pipeline_handles_edge_case_documents(spark, tmp_path):
    ids = packed_ids(
        corpus_pipeline.run(spark, write_corpus(tmp_path, odd_documents()))
    )
    assert ids.count(0) <= 1 and len(ids) > 10
    assert not {3, 30, 31, 32, 33} & set(ids)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
