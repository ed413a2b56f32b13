"""Python functions over the texts of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _parts(batch: pa.RecordBatch, text: str, most_bytes: int | None) -> Iterator[pa.RecordBatch]:
    """``batch``, or slices of it that end where their texts pass ``most_bytes``."""
    if most_bytes is None or not batch.num_rows:
        yield batch
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = min(int(np.searchsorted(ends, before + most_bytes, "right")) + 1, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def map_texts(df: DataFrame, compute: Callable[[list[bytes | None]], Sequence[pa.Array]],
              fields: Sequence[T.StructField], text: str = "text", most_bytes: int | None = None) -> DataFrame:
    """``df`` with the column ``text`` replaced by what ``compute`` makes of each batch of texts.

    ``compute`` gets the UTF-8 bytes of each text (None for null) and returns
    one Arrow array per field. The other columns pass through untouched. With
    ``most_bytes``, a batch ends where its texts pass that size, which bounds what
    ``compute`` holds to that and one text.
    """
    others = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole, text, most_bytes)):
            made = compute(batch.column(text).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], *made], names=[*others, *[f.name for f in fields]])

    schema = T.StructType([*[df.schema[c] for c in others], *fields])
    return df.select(*others, text).mapInArrow(run, schema)
