"""Row batches of tasks that run Python: exact values, also for null or very large ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
         "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
         "array<double>": pa.list_(pa.float64())}
#: Bytes of output after which a task hands its rows on.
HANDED_ON_BYTES = 32 << 20


@cache
def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, TYPES[kind]) for name, kind in (c.split(" ") for c in ddl.split(", "))])


def to_batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    schema = arrow_schema(ddl)
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def map_rows(df: DataFrame, rows_of: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str,
             size_of: Callable[[tuple], int] = lambda row: 100) -> DataFrame:
    """Apply a generator function to the rows of each partition.

    ``rows_of`` gets an iterator over a partition's rows and yields output rows
    of the schema ``ddl``.  ``size_of`` estimates an output row's bytes; output
    leaves the task in batches of bounded size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for row in rows_of(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            out.append(row)
            held += size_of(row)
            if held > HANDED_ON_BYTES:
                yield to_batch(out, ddl)
                out, held = [], 0
        if out:
            yield to_batch(out, ddl)

    return df.mapInArrow(run, ddl)


def in_chunks(rows: Iterator[tuple], chars: int) -> Iterator[list[tuple]]:
    """Rows whose second value is a text, in lists that end once their texts have more than so many characters."""
    chunk, held = [], 0
    for row in rows:
        chunk.append(row)
        held += len(row[1] or "")
        if held > chars:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk
