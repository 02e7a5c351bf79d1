"""Column functions over Arrow batches, and the word rule that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Rows handled at a time, so that a batch of long texts never holds several copies of all of them.
SLICE_ROWS = 512


def words(text: str | None) -> list[bytes]:
    """Words as UTF-8 bytes: A-Z lower-cased, split at the six ASCII white-space characters only."""
    return text.encode().lower().split() if text else []


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def dealt(keys: np.ndarray, columns: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row for each bucket (at most 65,536) that keys fall in: its number and, as bytes, its part of every column.

    Millions of values then pass a shuffle as a few rows.
    """
    bucket = (keys % buckets).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    filled = np.flatnonzero(sizes)
    ends = np.append(0, np.cumsum(sizes[filled]))

    def cut(column: np.ndarray) -> pa.Array:
        offsets = (ends * column.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(offsets), pa.py_buffer(column[order])])

    return pa.RecordBatch.from_arrays([pa.array(filled), *map(cut, columns.values())], names=["bucket", *columns])


def gathered(bucket: pa.Table, column: str, kind: type = np.int64) -> np.ndarray:
    """The values of a column that ``dealt`` cut, from all rows of a bucket."""
    return np.frombuffer(b"".join(bucket[column].to_pylist()), kind)


def with_computed(df: DataFrame, column: str, added: str, make: Callable[[], Callable]) -> DataFrame:
    """``df`` with the columns of the DDL schema ``added``, computed from the values of ``column``.

    ``make()`` runs once a task and returns a function from a list of values to a list of Python
    lists, one for each added column. Columns of the same names as the added ones are replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in df.columns if c not in new.names]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    source = df.select(*(f"`{c}`" for c in kept), df[column].alias("__value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        kinds = [to_arrow_schema(new).field(n).type for n in new.names]
        compute = make()
        for batch in slices(batches):
            made = compute(batch.column(len(kept)).to_pylist())
            arrays = batch.columns[:-1] + [pa.array(v, k) for v, k in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=kept + new.names)

    return source.mapInArrow(run, schema)
