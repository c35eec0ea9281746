"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A bit of a fingerprint is 1 if it is set in over half the XXH64 hashes of the text's word runs.
Texts are linked if their fingerprints differ in few bits, and connected texts form a component.

Fingerprints that agree under a mask share a bucket of that mask's table.  The masks come from
a code: every bit has a vector of ``radius + 1`` bits, every table has one too, and a mask keeps
the bits whose vector has an odd number of ones in common with that of the table.  The vectors of
``radius`` bits never span all vectors, so some table ignores all of them: fingerprints within the
radius are sure to share a bucket, and no other links exist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retailflow.llm.linking import components
from retailflow.llm.rows import whole_text
from retailflow.llm.storage import stored

SHINGLE_WORDS = 4
HASH_SEED = 42
BITS = 64
RADIUS = 4
#: Words that are hashed at a time, so that a very long text is never held as single words.
PIECE_WORDS = 100_000
#: Larger buckets are cut into chunks, and each pair of chunks is compared in a task of its own.
CHUNK_PRINTS = 50_000


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """Masks of which at least one is 0 at any ``radius`` places."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << k for k in range(bits) if (table & (k % vectors + 1)).bit_count() % 2) for table in range(1, vectors + 1)]


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's (UTF-8) runs of ``size`` words, in lower case (A-Z only).

    Runs count as often as they occur.  A text with fewer words is a single run; one without words has 0.
    """
    set_bits, runs, words, rest = np.zeros(BITS, np.int64), 0, [], text.lower()
    while rest:
        found = rest.split(None, PIECE_WORDS)
        rest = found.pop() if len(found) > PIECE_WORDS else b""
        words = words[max(len(words) - size + 1, 0):] + found
        if len(words) < size and (rest or runs):
            continue
        pieces = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)] if words else []
        hashes = np.array([xxh64_intdigest(x, HASH_SEED) for x in pieces], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        runs += len(hashes)
    return sum(1 << k for k in np.flatnonzero(2 * set_bits > runs).tolist())


def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprint of each text, as a signed number."""
    for batch in batches:
        prints = np.array([fingerprint(x.as_py()) for x in batch.column("text").cast(pa.binary())], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints)], names=["id", "print"])


def spanning_links(prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links within the radius that connect all fingerprints that such links connect.

    Only those not reached yet are compared with the next one, so copies of one text take few comparisons.
    """
    a, b = [], []
    while len(prints) > 1:
        reached, prints = [prints[-1]], prints[:-1]
        while reached and len(prints):
            at = reached.pop()
            near = np.bitwise_count(prints ^ at) <= radius
            if near.any():
                new = prints[near]
                a += [at] * len(new)
                b += new.tolist()
                reached += list(new)
                prints = prints[~near]
    return a, b


def bucket_links(radius: int, chunk: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of each bucket, from rows sorted by bucket.

    The rows of a bucket with more than ``chunk`` fingerprints come back instead, each with the number of its chunk.
    """
    def result(a: list[int], b: list[int], bucket: list[int | None], part: list[int | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bucket, pa.int64()),
                                           pa.array(part, pa.int32())], names=["a", "b", "bucket", "part"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket, part = np.zeros(0, np.int64), None, 0

        def closed() -> pa.RecordBatch:
            if part:
                return result(held.tolist(), held.tolist(), [bucket] * len(held), [part] * len(held))
            a, b = spanning_links(held, radius)
            return result(a, b, [None] * len(a), [None] * len(a))

        for batch in batches:
            buckets, prints = batch.column("bucket").to_numpy(), batch.column("print").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(buckets)]
            for begin, end in zip(edges, edges[1:]):
                if begin == end:
                    continue
                if buckets[begin] != bucket:
                    if len(held) > 1 or part:
                        yield closed()
                    held, bucket, part = prints[begin:end], buckets[begin], 0
                else:
                    held = np.r_[held, prints[begin:end]]
                while len(held) > chunk:
                    yield result(held[:chunk].tolist(), held[:chunk].tolist(), [bucket] * chunk, [part] * chunk)
                    held, part = held[chunk:], part + 1
        if len(held) > 1 or part:
            yield closed()
    return link


def near_links(prints: DataFrame, radius: int = RADIUS, chunk: int = CHUNK_PRINTS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``print`` within ``radius`` bits of each other."""
    tables = F.array(*[F.col("print").bitwiseAND(F.lit(mask - (mask >> 63 << 64))) for mask in covering_masks(radius)])
    rows = (prints.select("print", F.posexplode(tables).alias("table", "key"))
            .select("print", F.xxhash64("table", "key").alias("bucket")))
    kinds = "a bigint, b bigint, bucket bigint, part int"
    found = stored(rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(bucket_links(radius, chunk), kinds), "near-prints")
    large = found.filter("part is not null")
    parts = large.groupBy("bucket").agg(F.max("part").alias("last"))
    dealt = (large.join(parts, "bucket").select("bucket", "part", F.col("a").alias("print"), F.explode(F.sequence(F.lit(0), "last")).alias("other"))
             .filter("part <> other")
             .select("print", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket")))
    more = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(bucket_links(radius, 2 * chunk), kinds)
    return found.filter("part is null").select("a", "b").union(more.select("a", "b"))


def simhash_components(docs: DataFrame, text: str = "text", id: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Two documents are in one component if links of at most ``radius`` differing bits lead from one to
    the other; ``component_id`` is its smallest id (null if all its ids are null).  Null texts count as
    empty ones, and texts without words share the fingerprint 0.  Repeated rows come back as often as
    they were given.  Other columns play no part.
    """
    kind = docs.schema[id].dataType.simpleString()
    prints = stored(docs.select(F.col(id).alias("id"), whole_text(text).alias("text"))
                    .mapInArrow(printed, f"id {kind}, print bigint"), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = components(near_links(distinct.select("print"), radius))
    placed = distinct.join(groups.toDF("print", "group"), "print", "left").withColumn("group", F.coalesce("group", "print"))
    placed = stored(placed, "placed-fingerprints")
    names = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    named = stored(placed.join(names, "group").select("print", "component_id"), "components")
    return prints.join(named, "print").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
