"""Run a plain row generator inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 1000


def batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack row tuples into record batches of a bounded number of rows."""
    held: list[tuple] = []

    def pack() -> pa.RecordBatch:
        columns = zip(*held)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pack()
            held = []
    if held:
        yield pack()


def read_rows(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of the batches, a slice at a time so that long texts do not pile up."""
    for batch in source:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            yield from zip(*(column.to_pylist() for column in part.columns))


def map_rows(df: DataFrame, generate: Callable[[Iterator[tuple]], Iterable[tuple]],
             schema: str) -> DataFrame:
    """Apply ``generate`` (row tuples in, row tuples out) to each partition."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(source):
        yield from batches(generate(read_rows(source)), arrow_schema)

    return df.mapInArrow(run, schema)


def filter_with(docs: DataFrame, added: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` leaves, with the columns of ``docs`` and no others.

    ``step`` replaces the columns in ``added``; those that ``docs`` has already are set aside first.
    """
    hidden = {c: f"_kept_{c}" for c in docs.columns if c in added}
    left = step(docs.withColumnsRenamed(hidden))
    return left.select(*[F.col(f"`{hidden.get(c, c)}`").alias(c) for c in docs.columns])
