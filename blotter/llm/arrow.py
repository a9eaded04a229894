"""Moving documents through Arrow tasks in bounded pieces.

Texts range from one word to many megabytes, so a task never turns a whole
Arrow batch into Python objects, nor lets its output grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_AT_ONCE = 256
BYTES_AT_ONCE = 8 << 20


def rows_of(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[tuple]:
    """Every row of ``batches`` as a tuple, a few hundred turned at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield from zip(*(column.to_pylist() for column in part.columns))


def bytes_of(batches: Iterable[pa.RecordBatch], *text: str) -> Iterator[pa.RecordBatch]:
    """The batches with the named text columns as UTF-8 bytes, without decoding them."""
    for batch in batches:
        columns = [
            column.cast(pa.binary()) if name in text else column
            for name, column in zip(batch.schema.names, batch.columns)
        ]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, limit: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Rows packed into batches of about ``limit`` bytes of text and binary values."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size >= limit:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema)], schema=schema
    )


def whole_groups(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of long columns, sorted by the first ``keys`` of them, without cutting a group.

    Yields a table (one row per column) and the places where its groups start.
    """
    held = None
    for batch in batches:
        part = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        held = part if held is None else np.concatenate([held, part], axis=1)
        starts = np.flatnonzero((np.diff(held[:keys]) != 0).any(axis=0)) + 1
        if len(starts):  # the last group may go on in the next batch
            yield held[:, : starts[-1]], np.append(0, starts[:-1])
            held = held[:, starts[-1] :]
    if held is not None and held.shape[1]:
        yield held, np.zeros(1, np.int64)


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` is called so."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
