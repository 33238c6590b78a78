"""Adding a computed column to a table in Arrow batches of bounded text size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

import retailscope.llm

# Code that runs in Python workers travels with the task; executors need no copy of this package.
cloudpickle.register_pickle_by_value(retailscope.llm)

#: Bytes of text handled at a time; a longer single text is handled whole.
CHUNK_BYTES = 1 << 21


def text_chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices batches by the bytes of ``text``; gives each slice and its texts (null as '')."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > CHUNK_BYTES:
                yield batch.slice(start, i - start), [t or "" for t in column.slice(start, i - start).to_pylist()]
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start), [t or "" for t in column.slice(start).to_pylist()]


def with_columns(
    frame: DataFrame,
    fields: dict[str, DataType],
    make: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, list[pa.Array]]]],
) -> DataFrame:
    """``frame`` with the columns ``fields`` that ``make`` computes for each slice of a partition.

    Columns of the same names are replaced.
    """
    kept = frame.drop(*fields)
    schema = StructType(kept.schema.fields + [StructField(name, kind) for name, kind in fields.items()])
    names = list(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, arrays in make(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *names])

    return kept.mapInArrow(run, schema)
