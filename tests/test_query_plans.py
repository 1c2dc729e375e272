"""No job contains a step that would gather a table in one task or pair all rows with all rows."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from rolodisc.jobs import all_jobs
from rolodisc.operators.catalog import words
from rolodisc.plans import analytics, reports
from rolodisc.sources.warehouse import Warehouse
from tests.support import get_physical_plan

FORBIDDEN_PLAN_PATTERNS = [
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|FlatMapGroupsIn",
    r"windowspecdefinition\([^,]+ (ASC|DESC) NULLS|windowspecdefinition\(spec",
    r"SinglePartition, REPARTITION|RoundRobinPartitioning\(1\)|\) Coalesce",
]


@pytest.fixture(scope="module")
def plans_by_job(spark, awkward_dir):
    """The plans of each job's result and of every table that it writes on the way."""
    # Spark runs micro-batches in threads of its own, so their plans are held against every stream.
    of_batches, write = [], DataFrameWriter.parquet
    recorded = ContextVar("recorded", default=of_batches)

    def record_and_write(writer, *arguments, **options):
        recorded.get().append(get_physical_plan(writer._df))
        write(writer, *arguments, **options)

    def run(job):
        recorded.set(of_batches if job.__name__.startswith("stream") else [])
        recorded.get().append(get_physical_plan(job(spark, awkward_dir)))
        return recorded.get()

    with patch.object(DataFrameWriter, "parquet", record_and_write), ThreadPoolExecutor(
        6
    ) as pool:
        return {name: pool.submit(run, job) for name, job in all_jobs().items()}


@pytest.mark.parametrize("job", sorted(all_jobs()))
def test_every_step_of_a_job_is_keyed(plans_by_job, job):
    found = re.search(
        "|".join(FORBIDDEN_PLAN_PATTERNS), "\n".join(plans_by_job[job].result())
    )
    assert not found, found[0]


def test_filters_and_columns_reach_the_scans(spark, awkward_dir):
    plan = get_physical_plan(reports.track_count_between(spark, awkward_dir))
    assert "GreaterThanOrEqual(release_year,2019)" in plan
    assert "ReadSchema: struct<album_id:bigint>" in plan and "title" not in plan


def test_the_top_of_each_group_is_taken_before_the_shuffle(spark, awkward_dir):
    plan = get_physical_plan(analytics.longest_tracks_per_genre(spark, awkward_dir))
    assert len(re.findall(r"row_number\(\), 10, Partial", plan)) == 2


def test_a_word_lookup_is_pushed_into_the_index(spark, awkward_dir, tmp_path):
    analytics.title_word_index(spark, awkward_dir, tmp_path)
    index = Warehouse(spark, tmp_path).latest()["word_index"]
    assert "In(word, [echo,my])" in get_physical_plan(
        words.look_up_words(index, ["Echo", "MY"])
    )
