"""Helpers for functions that work on Arrow record batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of ``column`` each.

    A worker then turns a bounded amount of text into Python objects at a time,
    however long the texts are. A row longer than the bound comes alone.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes):
            if row > start and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def record_batch(schema: pa.Schema, columns: Iterable[Iterable]) -> pa.RecordBatch:
    """A record batch of the given schema from one sequence of values per field."""
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)],
                                      schema=schema)
