"""Dropping lines that many documents share, decided on hashes sorted across the cluster."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for a missing doc_id, below every real one.
NO_ID = -(1 << 63)


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without blanks at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _document_key() -> list[Column]:
    """Tells documents apart, also where two texts share a doc_id."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64(F.col("text").cast("string")).alias("text_key"),
    ]


def _decide(min_documents: int):
    """Streams sorted lines; gives those to drop, and those whose key goes on beyond the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            h1, h2, doc = (batch.column(i).to_numpy() for i in range(3))
            new_key = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
            new_doc = new_key | np.concatenate([[True], doc[1:] != doc[:-1]])
            starts = np.flatnonzero(new_key)
            key = np.cumsum(new_key) - 1
            open_ = (key == 0) | (key == key[-1])
            shared = np.add.reduceat(new_doc, starts, dtype=np.int64)[key] >= min_documents
            drop = shared & (doc != doc[starts][key])
            out = pa.table([*batch.columns, pa.array(open_)], names=[*batch.schema.names, "open"])
            yield from out.filter(pa.array(open_ | drop)).combine_chunks().to_batches()

    return run


@F.pandas_udf(T.BinaryType())
def keep_bitmap(dropped: pd.Series) -> pd.Series:
    """Deflated bits, one per line, to the byte with the last dropped one: 1 keeps the line."""

    def pack(positions: np.ndarray) -> bytes:
        keep = np.ones(8 * (int(max(positions)) // 8 + 1), dtype=bool)
        keep[np.asarray(positions, dtype=np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(pack)


@F.pandas_udf(T.StringType())
def kept_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    """The text's lines whose bit is 1 or that lie beyond the bitmap."""

    def cut(text: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None:
            return None
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).astype(bool)
        lines = text.split("\n")
        return "\n".join(line for i, line in enumerate(lines) if i >= len(keep) or keep[i])

    return pd.Series([cut(t, b) for t, b in zip(text, bitmap)], dtype=object)


def shared_line_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines of ``documents`` (doc_id, text) to drop as shared, as bitmaps instead of text.

    A line counts by its key (:func:`line_key`).  A key of at least
    ``min_chars`` code points in at least ``min_documents`` documents stays only
    in the largest ``doc_id`` that holds it, there with all its lines.  Returns
    ``doc``, ``text_key``, ``n_dropped`` and ``keep`` for documents that lose
    lines; all others keep every line.

    128-bit hashes of the keys are range-partitioned and sorted with document
    (largest first) and position, so each task streams whole runs of equal
    keys.  A key that reaches the edge of an Arrow batch, as a very common one
    does over many tasks, is settled by an aggregate over those keys alone.
    Null and empty texts hold one empty line.  Rows without ``doc_id`` count as
    one document, below all others.
    """
    line = F.posexplode(split_lines(F.col("text"))).alias("position", "line")
    lines = (
        documents.select(*_document_key(), line)
        .withColumn("key", line_key(F.col("line")))
        .where(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "position", "text_key")
        .checkpoint()
    )
    order = [F.col("h1"), F.col("h2"), F.col("doc").desc(), F.col("position")]
    fields = "h1 long, h2 long, doc long, position int, text_key long, open boolean"
    found = (
        lines.select("h1", "h2", "doc", "position", "text_key")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_decide(min_documents), fields)
        .checkpoint()
    )
    common = (
        found.where("open")
        .select("h1", "h2", "doc")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("documents"), F.max("doc").alias("first"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "first")
    )
    settled = found.where("open").join(common, ["h1", "h2"]).where(F.col("doc") != F.col("first"))
    dropped = found.where("not open").select("doc", "text_key", "position")
    return (
        dropped.unionByName(settled.select("doc", "text_key", "position"))
        .groupBy("doc", "text_key")
        .agg(F.collect_set("position").alias("positions"))
        .select("doc", "text_key", F.size("positions").alias("n_dropped"), keep_bitmap("positions").alias("keep"))
    )


def drop_shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with shared lines cut from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    See :func:`shared_line_bitmaps`.  A null text stays null.
    """
    names = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    bitmaps = shared_line_bitmaps(documents, min_chars, min_documents)
    doc, text_key = _document_key()
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    joined = documents.select(doc, text_key, row).join(bitmaps, ["doc", "text_key"], "left")
    text = F.col("row.text").cast("string")
    cut = kept_lines(F.when(F.col("keep").isNotNull(), text), F.col("keep"))
    result = joined.select(
        "row.*",
        F.size(split_lines(text)).cast("long").alias("_n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("_n_dropped"),
        F.coalesce(cut, text).alias("_text"),
    )
    return result.select(*names, F.col("_text").alias("text"), F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"))
