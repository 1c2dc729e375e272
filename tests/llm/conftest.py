"""Fixtures for small document DataFrames, tokenizer files and generated documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rolodisc.llm import jobs
from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture
def documents(spark):
    """Return a DataFrame factory taking texts (given IDs 0, 1, ...) or tuples of leading columns."""

    def create_documents(rows, partitions=3):
        rows = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
        df = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))
        return df.repartition(partitions)

    return create_documents


@pytest.fixture(scope="session")
def generated_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def generated(generated_dir):
    """Return the generated documents as a list of dicts."""
    return pq.read_table(f"{generated_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def byte_bpe_path():
    return jobs.tokenizer_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model_path():
    return jobs.tokenizer_path(jobs.COUNTING_TOKENIZER)
