"""Resolve order-dependent rows sequentially within independent conflict groups.

A dependency chain would need one distributed pass per step, however few rows it has. But rows
affect each other only if they are transitively connected by a shared requester or resource. These
*conflict groups* are labelled and partitioned across tasks, which stream through each one in order.
Callers first resolve what they can with joins and aggregations, such as many requests for a single
resource.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rolodisc.operators.components import label_stored_edges
from rolodisc.operators.joins import skew_join

_RESULT_BATCH_ROWS = 10_000


def with_conflict_group(
    df: DataFrame, requester_cols: Sequence[str], resource_cols: Sequence[str]
) -> DataFrame:
    """Add a ``conflict`` label shared by rows with the same requester or resource key.

    Both keys are hashed. A collision only merges two groups, which does not affect the results.
    ``df`` is read several times, so it should come from a staged table.
    """
    edges = df.withColumns(
        {"node": F.xxhash64(*requester_cols), "other": F.xxhash64(*resource_cols)}
    )
    labels = label_stored_edges(edges).toDF("node", "conflict")
    return skew_join(edges, labels, "node").select(*df.columns, "conflict")


def walk_conflicts(
    df: DataFrame,
    order_by: Sequence[str],
    resolver: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each conflict group's sorted rows to ``resolver``, as tuples without the label."""
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def resolve_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group in groupby(rows, itemgetter(0)):
            yield from resolver(row[1:] for row in group)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(resolve_groups(batches), _RESULT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, result_type))

    partitioned = df.select("conflict", *df.drop("conflict").columns).repartition(
        "conflict"
    )
    return partitioned.sortWithinPartitions("conflict", *order_by).mapInArrow(
        process_partition, schema
    )
