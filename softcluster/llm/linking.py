"""Groups of similar items from hash buckets, without listing the pairs inside a group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softcluster.llm.components import connected_components
from softcluster.llm.narrow import keep

#: Tells whether two contents are similar.
Similar = Callable[[np.ndarray, np.ndarray], bool]
LEADER_ROUNDS = 2
PART_ROWS = 1_000
PART_BYTES = 16 << 20
#: Rows of a few numbers each that may be sent to every task: some tens of MB.
BROADCAST_ROWS = 300_000


def _anew(key: str) -> Column:
    """The same key, dealt out afresh, so that a join may split the rows of a very common one."""
    return F.col(key).bitwiseXOR(F.lit(0)).alias(key)


def join_small(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Joins ``large`` with a table that is mostly small, and sends it to all tasks if it is.

    ``small`` has a few numbers per row and is counted first.  With more than ``BROADCAST_ROWS`` rows both
    sides are shuffled, and a very common key may be split.
    """
    small, rows = keep(small)
    if rows <= BROADCAST_ROWS:
        return large.join(F.broadcast(small), keys, how)
    return large.join(small.select(*[c if c != keys[0] else _anew(c) for c in small.columns]), keys, how)


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (bucket, id) whose bucket holds several ids."""
    several = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return join_small(buckets, several.select("bucket"), ["bucket"], "left_semi")


def _similar_pairs(similar: Similar):
    """Keeps the pairs (a, b, of_a, of_b) whose contents are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (c.to_pylist() for c in batch.columns[2:])
            keep = [similar(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in zip(left, right)]
            yield batch.select([0, 1]).filter(pa.array(keep, type=pa.bool_()))

    return run


def _marks(contents: list[np.ndarray], bits: int) -> np.ndarray:
    """A bitmap of each content with the bits that its values fall on."""
    shift = np.uint32(32 - (bits.bit_length() - 1))
    marks = np.zeros((len(contents), bits // 8), dtype=np.uint8)
    for mark, values in zip(marks, contents):
        row = np.zeros(bits, dtype=bool)
        row[values >> shift] = True
        mark[:] = np.packbits(row)
    return marks.view(np.uint64)


def most_common_values(size: int, mark: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """No fewer values than one content has in common with each of several others.

    A bit that only one of two contents has stands for at least one value that the other lacks.
    """
    own = np.bitwise_count(mark & ~marks).sum(axis=1, dtype=np.int64)
    other = np.bitwise_count(marks & ~mark).sum(axis=1, dtype=np.int64)
    return np.minimum(size - own, sizes - other)


def _join_group(rows: pa.Table, similar: Similar, min_similarity: float, bits: int) -> list[tuple[int, int]]:
    """Similar pairs of ids of one group that join all components holding any: one pair fewer than components joined."""
    ids, component, part = (rows[c].to_numpy() for c in ("id", "component", "part"))
    component = component.copy()
    contents = [np.frombuffer(c, np.uint32) for c in rows["content"].to_pylist()]
    sizes, marks = np.array([len(c) for c in contents]), _marks(contents, bits)
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    pairs = []
    for i in np.flatnonzero(part == low):
        rest = np.arange(i + 1, len(ids)) if low == high else np.flatnonzero(part == high)
        rest = rest[component[rest] != component[i]]
        common = most_common_values(sizes[i], marks[i], sizes[rest], marks[rest])
        for j in rest[common * (1 + min_similarity) >= min_similarity * (sizes[i] + sizes[rest]) - 1e-9]:
            if component[j] != component[i] and similar(contents[i], contents[j]):
                pairs.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                component[component == component[j]] = component[i]
    return pairs


def _join_groups(similar: Similar, min_similarity: float, bits: int):
    """Streams rows sorted by (bucket, low, high), and gives the joining pairs of each group."""

    def out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key = [rows[c].to_numpy() for c in ("bucket", "low", "high")]
        new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in key], axis=0)) + 1
        for a, b in zip([0, *new], [*new, rows.num_rows]):
            pairs = _join_group(rows.slice(a, b - a), similar, min_similarity, bits)
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(side, type=pa.int64()) for side in zip(*pairs)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            last = [rows[c].to_numpy() for c in ("bucket", "low", "high")]
            done = np.flatnonzero(np.any([k != k[-1] for k in last], axis=0)) if rows.num_rows else []
            cut = int(done[-1]) + 1 if len(done) else 0
            if cut:
                yield from out(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None and rest.num_rows:
            yield from out(rest)

    return run


def link_buckets(
    buckets: DataFrame,
    contents: DataFrame,
    similar: Similar,
    min_similarity: float,
    mark_bits: int,
    leader_rounds: int = LEADER_ROUNDS,
) -> DataFrame:
    """``id`` and ``component`` of all ids linked, directly or through others, by similar pairs within buckets.

    ``buckets`` (bucket, id) has distinct rows; ``contents`` (id, content) holds
    32-bit values of each id, which ``similar`` compares.  It must not accept
    contents whose common values are less than ``min_similarity`` of all values
    of both.  In each of the first rounds a bucket's ids are compared with one
    leader, which joins a group of any size by as many pairs as it has members.
    The last round compares all ids that still lie in different components of a
    common bucket.  After that no pair that shares a bucket is both similar and
    apart.

    For the last round a bucket is split into parts of about ``PART_ROWS`` ids
    or ``PART_BYTES`` of contents, and each pair of parts is compared in one
    place.  Bitmaps of ``mark_bits`` (a power of two, at least 64) rule out most
    pairs and never a similar one.  A similar pair joins its two components at
    once, so a group gives fewer pairs than it has rows.
    """

    def verified(pairs: DataFrame) -> DataFrame:
        return (
            pairs.distinct()
            .join(contents.select(F.col("id").alias("a"), F.col("content").alias("of_a")), "a")
            .join(contents.select(F.col("id").alias("b"), F.col("content").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b")
            .mapInArrow(_similar_pairs(similar), "a long, b long")
        )

    # Comparing takes long for few bytes, so these tasks are not to be merged by their size.
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    components = links = None
    for turn in range(leader_rounds + 1):
        if components is None:
            named = buckets.withColumn("component", F.col("id"))
        else:
            named = buckets.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        lead = F.min(F.struct(F.xxhash64("id", F.lit(turn)) if turn else F.lit(0), "id", "component")).alias("lead")
        last = turn == leader_rounds
        if last:
            named = named.join(contents.select("id", F.length("content").alias("size")), "id")
        parts = F.greatest(F.count("*") / PART_ROWS, F.sum("size") / PART_BYTES) if last else F.lit(1)
        mixed = (
            named.groupBy("bucket")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"), lead, F.ceil(parts).cast("int").alias("parts"))
            .where("low < high")
            .select("bucket", F.col("lead.id").alias("leader"), F.col("lead.component").alias("of"), "parts")
        )
        apart = join_small(named, mixed, ["bucket"])
        if last:
            key = ["bucket", "low", "high"]
            found = (
                apart.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
                .join(contents.select("id", "content"), "id")
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "component", "id", "content")
                .repartition(tasks, *key)
                .sortWithinPartitions(*key)
                .mapInArrow(_join_groups(similar, min_similarity, mark_bits), "a long, b long")
            )
        else:
            found = verified(apart.where("component != of").select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")))
        found, new = keep(found)
        links = found if links is None else links.unionByName(found)
        if turn == 0 or new:
            components = connected_components(links)
    return components
