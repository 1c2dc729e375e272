"""Row numbering and running aggregates that never sort a whole table or a hot key in one task.

Rows are split into range partitions (``slice``) of similar size. A row's sort position (``place``)
increases with the requested order: the high bits hold its partition ID and the low bits its index
within that partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.joins import repartition_by_row_count
from rolodisc.sources.scratch import stage

# The low bits of monotonically_increasing_id() that hold the row index within a partition.
POSITION_BITS = 33
MAX_KEY = 2**63 - 1
BEFORE_ALL, AFTER_ALL = "-1L", f"{MAX_KEY}L"

_PARTITION_ID_EXPR = f"int(shiftright(place, {POSITION_BITS}))"
_COMBINE_TEMPLATES = {
    "min": "least({}, {})",
    "max": "greatest({}, {})",
    "sum": "nvl({}, 0) + nvl({}, 0)",
}
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_sort_position(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the sort position ``place`` and stage. Only identical rows may tie on ``order_by``."""
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stage(ordered.withColumn("place", F.monotonically_increasing_id()))


def get_max_key(rows: DataFrame, key_column: str) -> int:
    """Return the maximum value of a key column, or 0 if there are no rows."""
    return rows.selectExpr(f"coalesce(max({key_column}), 0)").first()[0]


def assign_keys(
    rows: DataFrame, key_column: str, order_by: Sequence[str], start_after: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive keys in the given order, starting at ``start_after + 1``.

    Returns the rows and the last key used, after which the next batch continues.
    """
    positioned = with_sort_position(rows, order_by)
    numbered = positioned.withColumn(
        key_column, F.expr(f"(place & {2**POSITION_BITS - 1}) + 1")
    )
    keyed, last_keys = _continue_over_slices(numbered, {key_column: start_after})
    return keyed.drop("place"), last_keys[key_column]


def draw_keys(
    rows: DataFrame, sequences: Mapping[str, tuple[str, int]]
) -> tuple[DataFrame, dict[str, int]]:
    """Allocate keys from several sequences to the rows in ``place`` order, and stage them.

    A sequence is given as ``column: (SQL for the number of keys a row needs, key to start after)``.
    The column holds the last key allocated up to and including the row. Also returns each
    sequence's last key.
    """
    running_window = f"OVER (PARTITION BY {_PARTITION_ID_EXPR} ORDER BY place)"
    running_sums = [
        f"sum({count_expr}) {running_window} AS {column}"
        for column, (count_expr, _) in sequences.items()
    ]
    numbered = stage(rows.selectExpr("*", *running_sums))
    if not sequences:
        return numbered, {}
    return _continue_over_slices(
        numbered, {name: start for name, (_, start) in sequences.items()}
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    before: Mapping[str, tuple[str, str]] | None = None,
    after: Mapping[str, tuple[str, str]] | None = None,
    count: int = 0,
) -> DataFrame:
    """Add aggregates over the preceding (``before``) or following (``after``) rows of each key.

    Each new column is given as ``name: (function, SQL expression)``, where the function is min,
    max or sum. Rows need a ``place`` and non-null keys. Each window covers one key within one range
    partition, and the other partitions contribute one pre-aggregated row each. If the row ``count``
    is given, it is used to size the tasks.
    """
    aggregates = [(name, *spec, "ASC") for name, spec in (before or {}).items()]
    aggregates += [(name, *spec, "DESC") for name, spec in (after or {}).items()]
    keys_sql = ", ".join(keys)
    partial_aggs = []
    carry_exprs = []
    result_exprs = []
    for name, function, value, direction in aggregates:
        cross_partition_window = (
            f"PARTITION BY {keys_sql} ORDER BY slice {direction} {_PRECEDING_FRAME}"
        )
        local_window = f"PARTITION BY {keys_sql}, slice ORDER BY place {direction} {_PRECEDING_FRAME}"
        partial_aggs.append(F.expr(f"{function}({value}) AS {name}"))
        carry_exprs.append(
            f"{function}({name}) OVER ({cross_partition_window}) AS {name}"
        )
        combined = _COMBINE_TEMPLATES[function].format(
            name, f"{function}({value}) OVER ({local_window})"
        )
        result_exprs.append(f"{combined} AS {name}")
    partitioned = rows.selectExpr("*", f"{_PARTITION_ID_EXPR} AS slice")
    window_keys = [*keys, "slice"]
    partitioned = repartition_by_row_count(partitioned, count, *window_keys)
    partition_totals = repartition_by_row_count(
        partitioned.groupBy(window_keys).agg(*partial_aggs), count, *keys
    )
    carried_totals = repartition_by_row_count(
        partition_totals.selectExpr(*window_keys, *carry_exprs), count, *window_keys
    )
    return partitioned.join(carried_totals, window_keys).selectExpr(
        *rows.columns, *result_exprs
    )


def top_per_group(rows: DataFrame, group: str, order_by: str, count: int) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit in every partition before the shuffle, so skewed groups are safe.
    """
    row_number = F.expr(f"row_number() OVER (PARTITION BY {group} ORDER BY {order_by})")
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def _continue_over_slices(
    rows: DataFrame, start_keys: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Convert per-partition counters into global ones that continue after ``start_keys``.

    This collects one row per range partition, so at most the number of shuffle partitions.
    """
    max_rows = (
        rows.groupBy(F.expr(_PARTITION_ID_EXPR))
        .agg(*(F.max(name).alias(name) for name in start_keys))
        .collect()
    )
    max_by_partition = {row[0]: row for row in max_rows}
    partition_ids = range(max(max_by_partition, default=0) + 1)
    last_keys = {}
    for name, start in start_keys.items():
        sizes = [
            max_by_partition[index][name] if index in max_by_partition else 0
            for index in partition_ids
        ]
        *offsets, last_keys[name] = accumulate(sizes, initial=start)
        if last_keys[name] > MAX_KEY:
            raise OverflowError(
                f"{name} has no room for {sum(sizes)} keys after {start}"
            )
        offset_expr = f"array({', '.join(f'{value}L' for value in offsets)})[{_PARTITION_ID_EXPR}]"
        rows = rows.withColumn(name, F.expr(f"{offset_expr} + {name}"))
    return rows, last_keys
