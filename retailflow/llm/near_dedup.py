"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Every distinct run of five words is an element.  All weigh the same however often the text
repeats them, as texts are compared by their sets of runs in the end.  An element arrives at
each register of a signature after an exponential waiting time with its weight as rate, in
order of time; a register keeps the element that arrives first.  An element is given up as
soon as its next arrival is later than what all registers hold.  Two texts agree in a
register with the probability Jaccard similarity of their elements.

Texts that agree in all registers of some band are candidates.  Candidates are compared
exactly by their sets of word runs, and texts with a similarity of at least 0.8 are linked;
connected texts form a class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.linking import candidate_clusters, components, similar_links
from retailflow.llm.rows import row_hash, text_key, whole_text
from retailflow.llm.storage import stored
from retailflow.llm.words import bounded, mix, powers, scan_words, shingles, span_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A prime, so that every element visits all registers in an order of its own.
REGISTERS = 257
BANDS, BAND_REGISTERS = 32, 8
#: Of 64 signature bits, half differ between unrelated texts and a tenth at a similarity of 0.8.
FAR_BITS = 22

#: Odd steps between the hashes that one element draws.
STEPS = powers(0xD1342543DE82EF95, REGISTERS + 1)


def elements(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word runs of each text, ordered by text: (text number, hash)."""
    words = scan_words(column, lower=True)
    run, at = shingles(span_hashes(words.data, words.start, words.end), words.first, size)
    owner = words.owner[at]
    order = np.lexsort((run, owner))
    run, owner = run[order], owner[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], run[new]


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The element that arrives first at each register of each text."""
    earliest = np.full(texts * REGISTERS, np.inf)
    holder = np.zeros(texts * REGISTERS, np.uint64)
    first, stride = (mix(element ^ np.uint64(k)) for k in (1, 2))
    first, stride = (first % REGISTERS).astype(np.int64), (stride % (REGISTERS - 1)).astype(np.int64) + 1
    live, time = np.arange(len(element)), np.zeros(len(element))
    for k in range(REGISTERS):
        if not len(live):
            break
        uniform = ((mix(element[live] + STEPS[k + 1]) >> np.uint64(11)) + 0.5) * 2.0 ** -53
        time -= np.log(uniform) / (weight[live] * (REGISTERS - k))
        slot = owner[live] * REGISTERS + (first[live] + stride[live] * k) % REGISTERS
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        holder[slot[won]] = element[live[won]]
        latest = earliest.reshape(texts, REGISTERS).max(axis=1)
        on = time < latest[owner[live]]
        live, time = live[on], time[on]
    return holder.reshape(texts, REGISTERS)


def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band hashes and a 64-bit sketch for each text that has a word."""
    for batch in bounded(batches, "text", rows=2000):
        owner, element = elements(batch.column("text"), SHINGLE_WORDS)
        texts, number = np.unique(owner, return_inverse=True)
        held = signatures(number, element, np.ones(len(element)), len(texts))
        bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
        for k in range(BAND_REGISTERS):
            bands = mix(bands * STEPS[1] + held[:, k * BANDS:(k + 1) * BANDS])
        bits = np.packbits((mix(held[:, :64]) & np.uint64(1)).astype(np.uint8), axis=1)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS),
                                         pa.array(bands.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(texts)), lists, pa.array([x.tobytes() for x in bits], pa.binary())],
                                         names=["item", "bands", "sketch"])


def same_runs(similarity: float = SIMILARITY, size: int = SHINGLE_WORDS) -> Callable:
    """Compare texts by their sets of word runs: common runs over all runs of the two."""
    def comparer(column: pa.Array) -> tuple[Callable, Callable]:
        owner, run = elements(column, size)
        kinds, number = np.unique(run, return_inverse=True)
        edges = np.searchsorted(owner, np.arange(len(column) + 1))
        sizes, mark = np.diff(edges), np.zeros(len(kinds), bool)

        def near(i: int, end: int) -> np.ndarray:
            own = number[edges[i]:edges[i + 1]]
            mark[own] = True
            seen = np.r_[0, np.cumsum(mark[number[edges[i + 1]:edges[end]]])]
            mark[own] = False
            common = np.diff(seen[edges[i + 1:end + 1] - edges[i + 1]])
            alike = (common > 0) & (common >= similarity * (sizes[i + 1:end] + sizes[i] - common) - 1e-9)
            return np.flatnonzero(alike) + i + 1
        return near, lambda i, j: True
    return comparer


def duplicate_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Classes of near-duplicate texts: ``(item, group)``, both keys of texts.

    Texts that are in no class with another text are left out, and so are texts without words.
    """
    texts = docs.select(text_key(text).alias("item"), whole_text(text).alias("text"))
    signs = stored(texts.mapInArrow(signed, "item binary, bands array<bigint>, sketch binary")
                   .groupBy("item").agg(F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "signatures")
    clusters = candidate_clusters(signs.select(F.explode("bands").alias("bucket"), "item"), signs.select("item", "sketch"), FAR_BITS)
    members = texts.dropDuplicates(["item"]).join(clusters, "item")
    return components(similar_links(members, same_runs()))


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per document: its id, the class it is in, and how many documents the class has.

    ``class_id`` is the smallest id in the class (null if all its ids are null).  Equal texts are
    always in one class.  Texts without words are copies of nothing: each is a class of its own.
    """
    rows = docs.select(F.col(id).alias("id"), text_key(text).alias("item"),
                       whole_text(text).rlike(r"[^\x20\x09-\x0D]").alias("worded"))
    classes = stored(rows.filter("worded").join(duplicate_classes(docs, text), "item", "left")
                     .select("id", F.coalesce("group", "item").alias("class")), "classes")
    named = classes.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    found = classes.join(stored(named, "class-names"), "class").select(F.col("id").alias(id), "class_id", "class_size")
    alone = rows.filter("not worded").select(F.col("id").alias(id), F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return found.union(alone)


def drop_near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Keep one document of each class, that with the smallest id; all columns stay as they are.

    Of fully equal rows one stays.  Texts without words are kept, but for repeated rows.
    """
    packed = docs.select(text_key(text).alias("item"), row_hash(docs).alias("row_key"),
                         F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id")).alias("rank"),
                         whole_text(text).rlike(r"[^\x20\x09-\x0D]").alias("worded"), F.struct("*").alias("row"))
    keys = ["item", "row_key"]
    chosen = (packed.drop("row").join(duplicate_classes(docs, text), "item", "left")
              .groupBy(F.coalesce("group", "item"), F.when(F.col("worded"), 0).otherwise(F.col("row_key"))).agg(F.min(F.struct("rank", *keys)).alias("kept")).select("kept.item", "kept.row_key"))
    return packed.dropDuplicates(keys).join(stored(chosen, "kept"), keys, "left_semi").select("row.*")
