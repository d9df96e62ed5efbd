"""Reading text columns inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Documents handled at a time inside a task, which bounds its memory.
SLICE = 256


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null text is empty.

    ``bytes.split()`` splits at space, tab, line feed, vertical tab, form feed
    and carriage return only, and ``bytes.lower()`` lowers A-Z only.
    """
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
