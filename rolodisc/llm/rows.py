"""Apply Python functions to text columns, and key rows for joining back per-document results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of text that a task decodes to Python strings at once. A longer text is never split.
BYTES_PER_CALL = 16 * 2**20


def text_or_empty(column: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def named(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Resolve columns by their literal names, escaping any dots or backticks."""
    return [df["`" + name.replace("`", "``") + "`"] for name in names]


def map_texts(
    df: DataFrame,
    column: str,
    keep_columns: Sequence[str],
    batch_fn: Callable[[list[str]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Return ``keep_columns`` and the ``schema_ddl`` fields that ``batch_fn`` computes per text.

    No shuffle is needed. A computed field replaces a passthrough column with the same name.
    """
    result_schema = StructType.fromDDL(schema_ddl)
    result_type = pa.struct(to_arrow_schema(result_schema))
    passthrough = [
        name for name in keep_columns if name.lower() not in result_schema.names
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch_by_size(batch):
                texts = [
                    text.decode(errors="replace")
                    for text in chunk.column(0).to_pylist()
                ]
                results = pa.array(list(batch_fn(texts)), result_type).flatten()
                yield pa.record_batch(
                    [*chunk.columns[1:], *results], [*passthrough, *result_schema.names]
                )

    input_df = df.select(text_or_empty(column).cast("binary"), *named(df, passthrough))
    output_schema = StructType([*input_df.schema.fields[1:], *result_schema.fields])
    renamed_df = input_df.toDF(
        *(f"column_{index}" for index in range(len(passthrough) + 1))
    )
    return renamed_df.mapInArrow(process_batches, output_schema)


def filter_texts(df: DataFrame, predicate: Callable[[str], bool]) -> DataFrame:
    """Keep rows whose ``text`` satisfies ``predicate``. Only the text is sent to Python, once."""

    @F.arrow_udf("boolean")
    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array(map(predicate, decoded), pa.bool_())

    return df.where(evaluate_predicate(text_or_empty().cast("binary")))


def document_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns``, so ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64(*columns).alias("content")).alias("document")


def keyed_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Return each row's ``document`` key, and all its columns in the struct ``row``."""
    return documents.select(
        key, F.struct(*named(documents, documents.columns)).alias("row")
    )


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    chunk_ids = (
        pc.binary_length(batch.column(0)).to_numpy().cumsum(dtype=np.int64)
        // BYTES_PER_CALL
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
