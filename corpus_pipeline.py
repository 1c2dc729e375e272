"""Turn raw documents into packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return a subset of ``docs`` with rows unmodified and extra columns preserved. Empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rolodisc.llm import jobs
from rolodisc.llm.exact_dedup import drop_exact_duplicates
from rolodisc.llm.language import filter_by_language
from rolodisc.llm.mixing import TemperedMixture, mix_sources
from rolodisc.llm.packing import stored_order
from rolodisc.llm.simhash import drop_near_duplicates
from rolodisc.session import build_session
from rolodisc.sources.scratch import release, stage


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches none of the labelled languages.

    The model is trained on the ``lang`` column. Rows with a null label and duplicate rows are
    classified like any other row.
    """
    return filter_by_language(docs, jobs.learn_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id.

    Null text is treated as empty, and null ids sort lowest.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling the largest to their target weights.

    The output is sorted in mixture order. A null source is treated as its own source, and
    duplicate rows are counted once.
    """
    return mix_sources(docs, TemperedMixture())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows in storage order and return the packed segments with their ids.

    A null or empty text is packed as just the end-of-document token id.
    """
    return jobs.pack_with_checksums(docs, stored_order())


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for index, (_, apply_stage) in enumerate(STAGES):
        previous = docs
        docs = stage(apply_stage(spark, docs, sf_dir))
        if index:
            release(previous)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
