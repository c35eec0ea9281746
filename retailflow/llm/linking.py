"""Groups of similar texts from hashed buckets, returning only links that connect something new.

1. ``candidate_clusters``: the bit sketches of all items of a bucket are compared, and items
   are linked unless theirs lie far apart, or their word counts rule out that they are similar.  Connected items form a cluster.  Large buckets
   are cut into chunks as clusters are in the next step.  Clusters that chance links have
   made large are split again into what each bucket links.
2. ``similar_links``: the texts of a cluster, or of each part of it, are compared exactly.
   Many texts are cut into chunks, and each pair of chunks is compared in a task of its own,
   so every two of them meet while no task holds more than two chunks.  Only links that join
   something new are returned.
3. ``components``: connected groups of the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.storage import stored

#: Gives, for texts in one Arrow column, two functions: from a text's number and an end to later texts before
#: that end that may be similar, and from two numbers to whether they are.
Comparer = Callable[[pa.Array], tuple[Callable[[int, int], np.ndarray], Callable[[int, int], bool]]]

#: Links that a task takes at least when it writes links or moves, so that few links make few files.
LINKS_PER_TASK = 20_000
CHUNK_ROWS = 400
CHUNK_SKETCHES = 2000
CHUNK_CHARS = 8_000_000
#: Words are counted in so many bins to tell texts apart before they are fetched; a multiple of eight.
COUNT_BINS = 16


class Groups:
    """Connected groups of numbers from 0."""

    def __init__(self, size: int) -> None:
        self.root = list(range(size))

    def top(self, i: int) -> int:
        root = self.root
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def join(self, i: int, j: int) -> None:
        """Make two groups one; it is known by its smallest number."""
        x, y = self.top(i), self.top(j)
        self.root[max(x, y)] = min(x, y)


def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by links from every item to the smallest of its group."""
    for batch in batches:
        a, b = batch.column("a"), batch.column("b")
        both = pa.chunked_array([a, b]).combine_chunks().dictionary_encode()
        items = both.dictionary.take(order := pc.sort_indices(both.dictionary))
        rank = np.empty(len(order), np.int64)
        rank[order.to_numpy()] = np.arange(len(order))
        ends = rank[both.indices.to_numpy()].tolist()
        groups = Groups(len(items))
        for i, j in zip(ends[:len(a)], ends[len(a):]):
            groups.join(i, j)
        roots = np.array([groups.top(i) for i in range(len(items))], np.int64)
        linked = np.flatnonzero(roots != np.arange(len(items)))
        yield pa.RecordBatch.from_arrays([items.take(pa.array(roots[linked])), items.take(pa.array(linked))], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Connected groups of ``links(a, b)``: one row ``(item, group)`` per linked item.

    ``group`` is an item of the group, the same for all of it.  In each pass every item moves to
    the first of itself and its neighbours, and links are replaced by links between the places
    that their ends moved to.  Links within one place vanish, so each pass handles a fraction of
    the links before it.  After the first pass the order is random, or a chain of rising items
    would get shorter by one item a pass.  At the end the moves are followed, last to first.
    """
    kind = links.schema["a"].dataType.simpleString()
    left = stored(links.mapInArrow(contracted, f"a {kind}, b {kind}").distinct(), "links")
    moves: list[DataFrame] = []
    while number := left.count():
        def ranked(item: str) -> Column:
            return F.struct((F.xxhash64(F.lit(len(moves)), item) if moves else F.lit(0)).alias("rank"), F.col(item).alias("item"))

        tasks = 1 + number // LINKS_PER_TASK
        ends = left.select(F.col("a").alias("item"), F.col("b").alias("other")).union(left.select("b", "a"))
        moved = stored(ends.groupBy("item").agg(F.min(ranked("other")).alias("near"))
                       .select("item", F.least(ranked("item"), "near")["item"].alias("group")).coalesce(tasks), "moves")
        left = stored(left.join(moved.toDF("a", "x"), "a").join(moved.toDF("b", "y"), "b").filter("x <> y")
                      .select(F.col("x").alias("a"), F.col("y").alias("b"))
                      .mapInArrow(contracted, f"a {kind}, b {kind}").distinct().coalesce(tasks), "links")
        moves.append(moved)
    groups = moves.pop() if moves else left.toDF("item", "group")
    while moves:
        groups = (moves.pop().join(groups.toDF("group", "further"), "group", "left")
                  .select("item", F.coalesce("further", "group").alias("group")))
    return groups


def sketch_bits(column: pa.Array) -> np.ndarray:
    """Binary values of one length, a multiple of eight bytes, as rows of 64-bit numbers."""
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]].reshape(len(column), -1).view(np.uint64)


def counted_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, as a row of bytes: its number of words, and how many fall in each of ``COUNT_BINS`` bins, 255 at most.

    hashes: of each word.  first: the first word of each text, with the end as last entry.
    """
    sizes = np.diff(first)
    place = np.repeat(np.arange(len(sizes)) * COUNT_BINS, sizes) + (hashes % np.uint64(COUNT_BINS)).astype(np.int64)
    bins = np.bincount(place, minlength=len(sizes) * COUNT_BINS).reshape(-1, COUNT_BINS)
    return np.concatenate([sizes.astype(np.uint64)[:, None].view(np.uint8), np.minimum(bins, 255).astype(np.uint8)], axis=1)


def least_edits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """No fewer words than this are added, removed or swapped between two texts, by their counts in bins."""
    more, fewer = np.maximum(a, b) - b, np.maximum(a, b) - a
    return np.maximum(more.sum(axis=1, dtype=np.int64), fewer.sum(axis=1, dtype=np.int64))


def close_sets(rows: pa.Table, far_bits: int, edited: float = 1) -> pa.RecordBatch:
    """Sets of rows of each part that are connected by sketches with at most ``far_bits`` differing bits.

    Every two rows of a part are compared, unless they are connected already.  If rows have
    ``counts``, as ``counted_words`` gives them, rows are only linked if these allow that at most the
    share ``edited`` of the longer text's words differs.  Returns the links ``(a, b)`` from a set's
    first item to all its items, itself too, and ``part``, a hash of the set.
    """
    part, sizes, bins = rows["part"].to_numpy(), None, None
    if "counts" in rows.column_names:
        counts = sketch_bits(rows["counts"].combine_chunks())
        order = np.lexsort((counts[:, 0], part))
        rows, sizes, bins = rows.take(pa.array(order)), counts[order, 0].astype(np.int64), counts[order, 1:].copy().view(np.uint8)
    item, sketch = rows["item"].combine_chunks(), sketch_bits(rows["sketch"].combine_chunks())
    begin = np.searchsorted(part, part)
    if sizes is not None:
        # The texts of a part come by their number of words; those too short to be similar are passed over.
        base = begin * (sizes.max() + 1)
        begin = np.searchsorted(base + sizes, base + np.ceil((1 - edited) * sizes - 1e-9).astype(np.int64))
    groups, label = Groups(len(part)), np.arange(len(part))
    at, back = np.arange(len(part)), 1
    while len(at := at[at - back >= begin[at]]):
        apart = at[label[at] != label[at - back]]
        near = apart[np.bitwise_count(sketch[apart] ^ sketch[apart - back]).sum(axis=1, dtype=np.int64) <= far_bits]
        if bins is not None:
            near = near[least_edits(bins[near], bins[near - back]) <= edited * sizes[near] + 1e-9]
        for i in near.tolist():
            groups.join(i, i - back)
        if len(near):
            label = np.array(groups.root)
            while (label != label[label]).any():
                label = label[label]
        back += 1
    shared = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
    sets: dict[int, list] = {}
    for top, one in zip(label[shared].tolist(), item.take(pa.array(shared)).to_pylist()):
        sets.setdefault(top, []).append(one)
    hashes, a, b = [], [], []
    for items in map(sorted, sets.values()):
        hashes += [int.from_bytes(blake2b(repr(items).encode(), digest_size=8).digest(), "big", signed=True)] * len(items)
        a += items[:1] * len(items)
        b += items
    return pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(a, item.type), pa.array(b, item.type)], names=["part", "a", "b"])


def whole_parts(work: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to rows sorted by ``part``, several parts at a time and each as a whole."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            if open_rows is not None:
                rows = pa.concat_tables([open_rows, rows])
            part = rows["part"].to_numpy()
            last = int(np.searchsorted(part, part[-1]))
            if last:
                yield work(rows.slice(0, last))
            open_rows = rows.slice(last)
        if open_rows is not None:
            yield work(open_rows)
    return apply


def compared_rows(size: str) -> Column:
    """Rows sent to tasks to compare every two of ``size`` texts, as each chunk goes to all others."""
    return F.col(size) * F.ceil(F.col(size) / CHUNK_ROWS)


def candidate_clusters(buckets: DataFrame, sketches: DataFrame, far_bits: int, edited: float = 1) -> DataFrame:
    """Clusters ``(item, group, part)`` of items that share a bucket; items without a near one in theirs are left out.

    buckets: ``bucket`` and ``item``, each item once per bucket.  sketches: ``item`` and ``sketch``
    (binary, of one length).  Every two items of a bucket meet; they are linked if at most
    ``far_bits`` bits of their sketches differ.  With ``counts`` in ``sketches``, texts of which more than
    the share ``edited`` must differ are not linked (see ``close_sets``).

    Chance links chain unrelated items to clusters that grow with the table.  A cluster of more than
    one chunk is therefore split into the sets that its buckets link, if these are less to compare.
    Items are then in several parts, and every two near items of a bucket still share one.
    """
    kind = buckets.schema["item"].dataType.simpleString()
    shared = (buckets.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).filter("count > 1")
              .withColumn("chunks", F.ceil(F.col("count") / CHUNK_SKETCHES).cast("int")))
    own = F.pmod(F.xxhash64("item"), F.col("chunks")).cast("int")
    compared = sketches.columns
    dealt = (shared.join(sketches, "item")
             .select(*compared, "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
             .select(*compared, F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("part")))
    sets = stored(dealt.repartition("part").sortWithinPartitions("part")
                  .mapInArrow(whole_parts(lambda rows: close_sets(rows, far_bits, edited)), f"part bigint, a {kind}, b {kind}").distinct(), "near-sets")
    clusters = stored(components(sets.select("a", "b")), "clusters")
    large = clusters.groupBy("group").count().filter(F.col("count") > CHUNK_ROWS).select("group", compared_rows("count").alias("whole"))
    parts = stored(sets.select(F.col("b").alias("item"), "part").join(clusters.join(large, "group"), "item"), "parts")
    split = stored(parts.groupBy("group", "whole", "part").count().groupBy("group", "whole").agg(F.sum(compared_rows("count")).alias("parts"))
                   .filter("parts < whole").select("group"), "split-clusters")
    return (clusters.join(split, "group", "left_anti").select("item", "group", F.lit(0).cast("long").alias("part"))
            .union(parts.join(split, "group", "left_semi").select("item", "group", "part")))


def similar_links(members: DataFrame, comparer: Comparer) -> DataFrame:
    """Links ``(a, b)`` that connect the similar texts of each part of a cluster.

    members: ``item``, ``group``, ``part`` and ``text``, each item once per part.
    """
    members = stored(members, "clustered-texts")
    sizes = members.groupBy("group", "part").agg(F.greatest(
        F.ceil(F.count("*") / CHUNK_ROWS), F.ceil(F.sum(F.length("text")) / CHUNK_CHARS), F.lit(1)).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("item"), F.col("chunks")).cast("int")
    dealt = (members.join(stored(sizes, "sizes"), ["group", "part"])
             .select("item", "text", "group", "part", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
             .select("item", "text", F.xxhash64("group", "part", F.least("own", "other"), F.greatest("own", "other")).alias("part")))
    kind = members.schema["item"].dataType.simpleString()

    def compare(rows: pa.Table) -> pa.RecordBatch:
        part, item = rows["part"].to_numpy(), rows["item"].combine_chunks()
        ends = np.searchsorted(part, part, "right")
        before = np.r_[0, np.cumsum(pc.utf8_length(rows["text"]).to_numpy())]
        a, b, groups, start = [], [], Groups(len(rows)), 0
        while start < len(rows):
            stop = int(ends[max(start, np.searchsorted(before, before[start] + CHUNK_CHARS) - 2)])
            near, similar = comparer(rows["text"].slice(start, stop - start).combine_chunks())
            for i in range(start, stop):
                for j in near(i - start, int(ends[i]) - start).tolist():
                    if groups.top(i) != groups.top(j + start) and similar(i - start, j):
                        groups.join(i, j + start)
                        a.append(i)
                        b.append(j + start)
            start = stop
        return pa.RecordBatch.from_arrays([item.take(pa.array(x, pa.int64())) for x in (a, b)], names=["a", "b"])

    # Stored, so that a task that compares texts needs no second Python process to group the links.
    return stored(dealt.repartition("part").sortWithinPartitions("part")
                  .mapInArrow(whole_parts(compare), f"a {kind}, b {kind}"), "similar-texts")
