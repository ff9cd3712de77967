"""Apply a function of whole texts to a DataFrame, a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text is alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, function: Callable[[pa.Array], list], fields: str,
              text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and the ``fields`` that ``function`` gives for each text.

    ``fields`` is a DDL schema; ``function`` takes an Arrow array of texts and returns one
    sequence of values for each field. An input column named like a field is replaced.
    """
    added = T._parse_datatype_string(fields)
    new = {f.name.lower() for f in added}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").alias("text to map"))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        for batch in batches:
            for part in pieces(batch, "text to map"):
                found = [x if isinstance(x, pa.Array) else pa.array(x, type=out.field(len(keep) + i).type)
                         for i, x in enumerate(function(part["text to map"]))]
                columns = [c.cast(f.type) for c, f in zip(part.columns[:-1], out)] + found
                yield pa.RecordBatch.from_arrays(columns, schema=out)

    return source.mapInArrow(run, schema)
