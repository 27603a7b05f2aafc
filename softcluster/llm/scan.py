"""Running a NumPy function over the whole texts of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from softcluster.llm.words import Block, text_blocks

#: Takes a block; gives the text number of each output row (None: one row per text) and the row's columns.
BlockFunction = Callable[[Block], tuple[np.ndarray | None, list]]


def scan_texts(documents: DataFrame, function: BlockFunction, fields: str, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Rows that ``function`` makes of each block of texts, after the ``keys`` of their document.

    ``fields`` declares the added columns.  Memory follows the size of a block
    or of the longest text.
    """
    source = documents.select(F.col("text").cast("string").alias("text"), *keys)
    schema = T.StructType([*source.schema.fields[1:], *T.StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                rows, columns = function(block)
                own = [c.slice(block.first, len(block)) for c in batch.columns[1:]]
                if rows is not None:
                    own = [c.take(pa.array(rows)) for c in own]
                made = [*own, *(pa.array(c) if isinstance(c, np.ndarray) else c for c in columns)]
                made = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(made, arrow)]
                yield pa.RecordBatch.from_arrays(made, schema=arrow)

    return source.mapInArrow(run, schema)
