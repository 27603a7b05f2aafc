"""How the sources of a language differ in their words: distances between sources, and each source's own terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from softcluster.llm.words import LOWER, text_blocks

#: A term is a run of ASCII letters and characters beyond ASCII.
IN_TERM = np.zeros(256, dtype=bool)
IN_TERM[65:91] = IN_TERM[97:123] = IN_TERM[128:] = True
#: Terms of fewer documents of a language are left out.
MIN_DOCUMENTS = 30
TOP = 50
#: Added to every count.
SMOOTHING = 5
#: Shares are whole numbers out of this many.
SCALE_DIGITS = 9
#: Sources on the left side of the distances that one step adds up.
LEFT = 64
CELLS = 1 << 20
CHUNK = 256

COUNTS = "lang string, source string, term string, n long, documents long"


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The text number and the lower-cased spelling of every term."""
    inside = IN_TERM[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    opens[heads] = inside[heads]
    starts = np.flatnonzero(opens)
    kept = LOWER[data[inside]]
    borders = np.append((np.cumsum(inside) - 1)[starts], len(kept)).astype(np.int64)
    spelled = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(borders), pa.py_buffer(kept))
    return np.searchsorted(offsets, starts, side="right") - 1, spelled.dictionary_encode()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, for each block of texts."""
    for batch in batches:
        lang, source = (batch.column(k).dictionary_encode() for k in (1, 2))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for block in text_blocks(batch.column(0)):
            text, terms = _terms(block.data, block.offsets)
            size = max(1, len(terms.dictionary))
            in_text, n = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
            key, back = np.unique(group[block.first + in_text // size] * size + in_text % size, return_inverse=True)
            columns = [
                lang.dictionary.take(pa.array(key // size // len(source.dictionary))),
                source.dictionary.take(pa.array(key // size % len(source.dictionary))),
                terms.dictionary.take(pa.array(key % size)).cast(pa.string()),
                pa.array(np.bincount(back, n, len(key)).astype(np.int64)),
                pa.array(np.bincount(back, minlength=len(key)).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "documents"])


def smoothed_share(count: np.ndarray, total: np.ndarray, terms: np.ndarray, smoothing: int = SMOOTHING) -> np.ndarray:
    """1 + floor(10^9 (count + smoothing) / (total + smoothing terms)), exact while the divisor is below 10^18.

    Long division, one decimal digit at a time, as the product would not fit in 64 bits.
    """
    rest, divisor = count + smoothing, np.maximum(total + smoothing * terms, 1)
    share = rest // divisor
    rest = rest % divisor
    for _ in range(SCALE_DIGITS):
        share = 10 * share + 10 * rest // divisor
        rest = 10 * rest % divisor
    return share + 1


def skyband(total: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` earlier rows dominate with no larger ``total`` and a smaller ``place``.

    If ``k`` rows dominate one, then so do ``k`` rows of the skyband itself,
    so each row is compared with those kept before it and with its own chunk.
    """
    kept = np.zeros(0, dtype=np.int64)
    for start in range(0, len(total), CHUNK):
        rows = np.arange(start, min(start + CHUNK, len(total)))
        above = ((total[kept] <= total[rows][:, None]) & (place[kept] < place[rows][:, None])).sum(axis=1)
        rows, above = rows[above < k], above[above < k]
        near = (total[rows] <= total[rows][:, None]) & (place[rows] < place[rows][:, None]) & (rows < rows[:, None])
        kept = np.concatenate([kept, rows[above + near.sum(axis=1) < k]])
    return kept


def _retain(cells: pa.Table, k: int) -> pa.Table:
    """The skyband of each language and source among ``cells`` (lang, source, term, n, total)."""
    by_term = pc.sort_indices(cells["term"]).to_numpy()
    place = np.empty(len(by_term), dtype=np.int64)
    place[by_term] = np.arange(len(by_term))
    cells = cells.append_column("place", pa.array(place))
    cells = cells.sort_by([("lang", "ascending"), ("source", "ascending"), ("n", "descending"), ("total", "ascending"), ("place", "ascending")])
    total, place = (cells[c].to_numpy() for c in ("total", "place"))
    codes = [pc.fill_null(cells[c].combine_chunks(), "").dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
    borders = np.flatnonzero((np.diff(codes[0]) != 0) | (np.diff(codes[1]) != 0)) + 1
    edges = [0, *borders.tolist(), len(total)]
    rows = [a + skyband(total[a:b], place[a:b], k) for a, b in zip(edges, edges[1:])]
    return cells.take(pa.array(np.concatenate(rows))).drop_columns("place")


def _own_terms(k: int):
    """Retains, over a whole partition, the terms that may be among the top ``k`` of their language and source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                more = pa.Table.from_batches([batch])
                held = _retain(more if held is None else pa.concat_tables([held, more]), k)
        if held is not None:
            yield from held.to_batches()

    return run


def _distances(sizes: dict[str, tuple[list, np.ndarray, int]], smoothing: int):
    """Sums, over the terms of a partition, of the distances between the shares of two sources."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums = None, None

        def flush() -> pa.RecordBatch:
            names = sizes[now[0]][0]
            left = names[now[1] * LEFT : (now[1] + 1) * LEFT]
            a, b = np.divmod(np.arange(sums.size), len(names))
            columns = [pa.array([now[0]] * sums.size, pa.string()), pa.array(left, pa.string()).take(pa.array(a)), pa.array(names, pa.string()).take(pa.array(b)), pa.array(sums.ravel())]
            other = pa.array(a + now[1] * LEFT != b)
            return pa.RecordBatch.from_arrays([c.filter(other) for c in columns], names=["lang", "source", "item", "value"])

        for batch in batches:
            lang, part, by_source = batch.column(0).to_pylist(), batch.column(1).to_numpy(), batch.column(2)
            at = 0
            while at < len(lang):
                if now != (lang[at], int(part[at])):
                    if now is not None:
                        yield flush()
                    now = lang[at], int(part[at])
                    names, totals, n_terms = sizes[now[0]]
                    sums = np.zeros((len(names[now[1] * LEFT : (now[1] + 1) * LEFT]), len(names)), dtype=np.int64)
                end = at + 1
                while end < len(lang) and (lang[end], part[end]) == now and (end - at) * len(names) < CELLS:
                    end += 1
                cells = by_source.slice(at, end - at)
                term = np.repeat(np.arange(end - at), cells.value_lengths().to_numpy())
                source = pc.index_in(cells.flatten().field("source"), value_set=pa.array(names, pa.string())).to_numpy()
                counts = np.zeros((end - at, len(names)), dtype=np.int64)
                counts[term, source] = cells.flatten().field("n").to_numpy()
                share = smoothed_share(counts, totals, n_terms, smoothing)
                for row in range(len(sums)):
                    sums[row] += np.abs(share - share[:, [now[1] * LEFT + row]]).sum(axis=0)
                at = end
        if now is not None:
            yield flush()

    return run


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP, smoothing: int = SMOOTHING) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    ``documents`` has text, lang and source; nulls count as ''.  A language
    keeps the terms of at least ``min_documents`` of its documents.  A source's
    smoothed share of a kept term (:func:`smoothed_share`) is compared with
    that of every other source, and with that of the whole language.  Rows
    (lang, source, part, item, value, rank): part ``pair`` has each other
    source of the language with the sum of the differences over all kept terms
    (0 without any), part ``term`` the ``top`` terms with the largest excess
    over the language.  Ties rank by UTF-8 bytes.  Repeated rows count each;
    further columns are ignored.

    A term can only be among the first ``top`` if fewer than ``top`` others
    have at least its count in the source, at most its count in the language
    and an earlier spelling.  Each partition retains just those, so few rows
    meet where a source is ranked, however many terms it has.  Only the list
    of sources goes to the driver; the result has a row for each pair of them.
    """
    texts = documents.select(
        F.coalesce(F.col("text"), F.lit("")).alias("text"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    )
    counts = texts.mapInArrow(_count_terms, COUNTS).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("by_source"))
        .where(F.col("documents") >= min_documents)
        .checkpoint()
    )
    cells = kept.select("lang", "term", "total", F.inline("by_source"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
        .join(kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_size")), "lang", "left")
        .na.fill(0, ["size", "n_terms", "lang_size"])
        .checkpoint()
    )
    sizes: dict[str, tuple[list, list, int]] = {}
    for r in groups.orderBy("lang", "source").collect():
        names, totals, _ = sizes.setdefault(r["lang"], ([], [], r["n_terms"]))
        names.append(r["source"])
        totals.append(r["size"])
    shipped = {lang: (names, np.array(totals, dtype=np.int64), n) for lang, (names, totals, n) in sizes.items()}

    parts = groups.groupBy("lang").agg(F.ceil(F.count("*") / LEFT).cast("int").alias("parts"))
    dealt = kept.join(F.broadcast(parts), "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "by_source")
    sums = (
        dealt.sortWithinPartitions("lang", "part")
        .mapInArrow(_distances(shipped, smoothing), "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    names = groups.select("lang", "source")
    others = names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"]).withColumn("part", F.lit("pair"))

    def share(count: str, size: str):
        """As :func:`smoothed_share`."""
        whole = F.lit(10**SCALE_DIGITS).cast("decimal(10,0)") * (F.col(count) + smoothing).cast("decimal(20,0)")
        return F.call_function("div", whole, (F.col(size) + smoothing * F.col("n_terms")).cast("decimal(20,0)")) + 1

    retained = cells.select("lang", "source", "term", "n", "total").mapInArrow(
        _own_terms(top), "lang string, source string, term string, n long, total long"
    )
    terms = (
        retained.join(groups, ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (share("n", "size") - share("total", "lang_size")).alias("value"))
        .where("value > 0")
    )
    columns = ["lang", "source", "part", "item", "value"]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select(*columns, rank).unionByName(terms.select(*columns, rank).where(F.col("rank") <= top))
