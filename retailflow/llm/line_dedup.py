"""Fuzzy de-duplication of lines over a whole corpus.

A line is compared as its words in lower case, without punctuation.  Its signature is a SimHash:
each bit is a vote of the line's parts by a bit of their hashes.  The signature has two parts.

* ``BLOCKS`` blocks of 32 bits, in which runs of three words vote.  A run's weight is drawn anew for
  each block and mostly small, so a few heavy runs decide a block, and an edit elsewhere leaves it
  as it is.  Of lines with an edit similarity of 0.85, about 0.98 agree in a whole block.
* ``CLOSE_BITS`` bits, in which all word pairs vote alike.  They tell how much two lines have in common.

Lines that share a block and differ in few of the other bits are candidates, unless their word
counts already rule out that they are similar.  Candidates are compared by edit similarity, similar lines are linked, and of each connected group of lines only
the first occurrence in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from retailflow.llm.linking import candidate_clusters, components, counted_words, similar_links
from retailflow.llm.rows import row_hash, text_key, whole_text
from retailflow.llm.storage import stored
from retailflow.llm.words import PUNCTUATION, bounded, mix, powers, scan_words, shingles, span_hashes

SIMILARITY = 0.85
#: Shorter lines are only similar to equal ones, as one edit is too much.
LEAST_WORDS = 6
BLOCKS, BLOCK_BYTES, RUN_WORDS = 10, 4, 3
CLOSE_BITS = 192
#: Half of the bits differ between lines without common word pairs; at the least similarity, about 50 do (standard deviation 7).
FAR_BITS = 70
#: Words are counted in so many bins before edit distances are worked out.
BINS = 64
#: Bits of the map by which lines are picked before they are sent to be compared.
MAP_BITS = 1 << 26

#: Odd factors that draw the weights of word runs, one for each block.
DRAWS = powers(0xD1342543DE82EF95, BLOCKS + 1)[1:]
#: The eight bits of each byte value, one in each byte of a number.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)).view(np.uint64)

#: Punctuation and what replaces it when lines are compared.
BLANKS = {b: " " for b in np.flatnonzero(PUNCTUATION).tolist()}

ROW = ["row_key", "text_key"]


def majority(hashes: np.ndarray, begins: np.ndarray, weight: np.ndarray | None = None, heaviest: int = 1) -> np.ndarray:
    """For each group of hashes, the bits that are set in over half of its weight, as a row of bytes.

    begins: the first hash of each group.  Without ``weight`` all hashes weigh 1.  Eight bits are counted at a time, one in each byte of a number, so
    groups are cut into pieces of which no byte can overflow.
    """
    sizes, room, pieces = np.diff(np.r_[begins, len(hashes)]), 255 // heaviest, begins
    if sizes.max() > room:
        pieces = np.flatnonzero((np.arange(len(hashes)) - np.repeat(begins, sizes)) % room == 0)
    half = ((sizes if weight is None else np.add.reduceat(weight, begins)) // 2)[:, None]
    found = []
    for octet in hashes.view(np.uint8).reshape(len(hashes), -1).T:
        votes = SPREAD.take(octet)
        votes = np.add.reduceat(votes if weight is None else votes * weight, pieces).view(np.uint8).reshape(-1, 8)
        if len(pieces) > len(begins):
            votes = np.add.reduceat(votes, np.searchsorted(pieces, begins), axis=0, dtype=np.uint64)
        found.append(np.packbits(votes > half, axis=1))
    return np.concatenate(found, axis=1)


def block_bits(runs: np.ndarray, begins: np.ndarray, draw: np.uint64) -> np.ndarray:
    """A block for each line: its word runs vote with weights that ``draw`` gives them.

    A run gets a random place and weighs the inverse of its third power, 27 for the least place of the line.
    Runs at over three times that place would weigh less than 1 and are left out.
    """
    place = (runs >> np.uint64(32)).astype(np.uint32) * draw.astype(np.uint32)
    least = np.maximum(np.minimum.reduceat(place, begins), 1)
    reach = np.minimum(least, 2 ** 32 // 3) * np.uint32(3)
    sizes = np.diff(np.r_[begins, len(runs)])
    heavy = np.flatnonzero(place <= np.repeat(reach, sizes))
    first = np.searchsorted(heavy, begins)
    nearest = np.repeat(least, np.diff(np.r_[first, len(heavy)]))
    weight = np.round(27 * np.minimum(nearest / np.maximum(place[heavy], 1), 1) ** 3).astype(np.uint64)
    return majority(mix(runs[heavy] + draw).astype(np.uint32), first, weight, 27)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SimHash signatures of lines, as rows of bytes: all blocks, the bits that all word pairs vote on, and word counts.

    hashes: of each word.  first: the first word of each line, with the end as last entry; each line has a word.
    """
    runs, at = shingles(hashes, first, RUN_WORDS)
    begins = np.searchsorted(at, first[:-1])
    pairs, at = shingles(hashes, first, 2)
    opens = np.searchsorted(at, first[:-1])
    return np.concatenate([*[block_bits(runs, begins, draw) for draw in DRAWS],
                           *[majority(mix(pairs + draw), opens) for draw in DRAWS[:CLOSE_BITS // 64]],
                           counted_words(hashes, first)], axis=1)


def hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line with a word: its row, its number in the text, a hash of its words and its signature.

    Lines with too few words to be similar to others have none.
    """
    for batch in bounded(batches, "text"):
        words = scan_words(batch.column("text"), lower=True, between=PUNCTUATION)
        breaks = np.flatnonzero(words.data == 10)
        owner = words.owner
        line = np.searchsorted(breaks, words.start) + owner
        new = np.flatnonzero(np.diff(line, prepend=-1))
        owner, line = owner[new], line[new]
        hashes = span_hashes(words.data, words.start, words.end)
        number = np.arange(len(hashes)) - np.repeat(new, np.diff(np.r_[new, len(hashes)]))
        whole = np.add.reduceat(mix(hashes + number.astype(np.uint64)), new) if len(new) else hashes
        sizes = np.diff(np.r_[new, len(hashes)])
        long = sizes >= LEAST_WORDS
        found = [None] * len(new)
        if long.any():
            for k, signature in zip(np.flatnonzero(long).tolist(),
                                    signatures(hashes[np.repeat(long, sizes)], np.r_[0, np.cumsum(sizes[long])])):
                found[k] = signature.tobytes()
        rows = batch.select(["rank", *ROW]).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays(
            [rows.column("rank"), rows.column("row_key"), rows.column("text_key"),
             pa.array((line - owner - np.searchsorted(breaks, words.texts[:-1])[owner]).astype(np.int32)),
             pa.array(whole.view(np.int64)), pa.array(found, pa.binary())],
            names=["rank", *ROW, "number", "line", "signature"])


def edit_distance(a: Sequence[str], b: Sequence[str]) -> int:
    """Levenshtein distance, a column of the table at a time as the bits of one whole number.

    What both begin and end with costs nothing and is left out first.
    """
    least = min(len(a), len(b))
    same = next((k for k in range(least) if a[k] != b[k]), least)
    tail = next((k for k in range(least - same) if a[-1 - k] != b[-1 - k]), least - same)
    a, b = a[same:len(a) - tail], b[same:len(b) - tail]
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    every, top, distance = (1 << len(a)) - 1, 1 << max(len(a) - 1, 0), len(a)
    if not a:
        return len(b)
    up, down = every, 0
    for c in b:
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(across | up) & every, up & across
        distance += bool(right & top) - bool(left & top)
        right = right << 1 | 1
        up, down = (left << 1 | ~(across | right)) & every, right & across & every
    return distance


def plain_words(line: str) -> list[str]:
    """The words that lines are compared by."""
    return line.translate(BLANKS).lower().split()


def same_wording(similarity: float = SIMILARITY) -> Callable:
    """Compare lines by edit similarity: one less the edit distance over the longer length, in words."""
    def comparer(column: pa.Array) -> tuple[Callable, Callable]:
        lines = [plain_words(x) for x in column.to_pylist()]
        lengths = np.array([len(x) for x in lines])
        bins = np.fromiter((hash(word) % BINS for line in lines for word in line), np.int64, lengths.sum())
        counts = np.bincount(np.repeat(np.arange(len(lines)) * BINS, lengths) + bins, minlength=len(lines) * BINS)
        counts = counts.reshape(-1, BINS).astype(np.int32)

        def near(i: int, end: int) -> np.ndarray:
            """Lines whose word counts don't rule out similarity: each edit adds, removes or swaps one word."""
            added = np.maximum(counts[i + 1:end] - counts[i], 0).sum(axis=1)
            least = np.maximum(added, added - lengths[i + 1:end] + lengths[i])
            return np.flatnonzero(least <= (1 - similarity) * np.maximum(lengths[i + 1:end], lengths[i]) + 1e-9) + i + 1

        def similar(i: int, j: int) -> bool:
            return edit_distance(lines[i], lines[j]) <= (1 - similarity) * max(lengths[i], lengths[j]) + 1e-9
        return near, similar
    return comparer


def place_bit(row_key: Column | np.ndarray, number: Column | np.ndarray, modulo: Callable) -> Column | np.ndarray:
    """The bit that stands for a line of a row, in a map of ``MAP_BITS`` bits."""
    return modulo(modulo(row_key, MAP_BITS) + number * 1_000_003, MAP_BITS)


def place_map(places: DataFrame) -> np.ndarray:
    """A map with the bits of all lines in ``places``: ``row_key`` and ``number``.  Its size is the same for any table."""
    bit = place_bit(F.col("row_key"), F.col("number").cast("long"), lambda x, y: F.pmod(x, F.lit(y).cast("long"))) + 1
    pieces = (places.select(F.bitmap_bucket_number(bit).alias("piece"), F.bitmap_bit_position(bit).alias("bit"))
              .groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    found = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    for row in pieces:
        found[row["piece"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def picked_lines(marked: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The lines whose bits are set in a map of places, and few others, with their places."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in bounded([whole], "text")):
            lines = pc.split_pattern(batch.column("text"), "\n")
            owner, line = pc.list_parent_indices(lines).to_numpy(), pc.list_flatten(lines)
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            bit = place_bit(batch.column("row_key").to_numpy()[owner], number, np.mod)
            found = np.flatnonzero(marked[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            rows = batch.select(ROW).take(pa.array(owner[found]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(number[found].astype(np.int32)), line.take(pa.array(found))],
                                             names=[*ROW, "number", "text"])
    return pick


def without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the lines whose numbers ``dropped`` lists, and how many lines each lost."""
    for batch in batches:
        texts, losses = [], []
        for text, dropped in zip(batch.column("text").to_pylist(), batch.column("dropped").to_pylist()):
            gone = set(dropped or ())
            texts.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone) if gone else text)
            losses.append(len(gone))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(losses, pa.int32()),
                                          batch.column("missing")], names=["row", "text", "lost", "missing"])


def line_groups(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Groups ``(line, group)`` of different but similar lines.

    docs: ``row_key``, ``text_key``, ``text``.  distinct: ``line``, ``signature``, and ``first``, a place where the line stands.
    """
    distinct = distinct.filter("signature is not null")
    blocks = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", k * BLOCK_BYTES + 1, BLOCK_BYTES)) for k in range(BLOCKS)])
    buckets = distinct.select(F.col("line").alias("item"), F.explode(blocks).alias("bucket"))
    counts = BLOCKS * BLOCK_BYTES + CLOSE_BITS // 8
    sketches = distinct.select(F.col("line").alias("item"), F.substring("signature", BLOCKS * BLOCK_BYTES + 1, CLOSE_BITS // 8).alias("sketch"),
                               F.expr(f"substring(signature, {counts + 1})").alias("counts"))
    clusters = candidate_clusters(buckets, sketches, FAR_BITS, 1 - SIMILARITY)
    members = stored(distinct.select(F.col("line").alias("item"), *[f"first.{name}" for name in (*ROW, "number")]).join(clusters, "item"), "members")
    place = [*ROW, "number"]
    texts = (docs.mapInArrow(picked_lines(place_map(members)), "row_key bigint, text_key binary, number int, text string")
             .dropDuplicates(place))
    links = similar_links(members.join(texts, place).select("item", "group", "part", "text"), same_wording())
    return components(links).withColumnRenamed("item", "line")


def drop_repeated_lines(docs: DataFrame, text: str = "text", id: str = "doc_id", lost: str | None = None,
                        keep_emptied: bool = True) -> DataFrame:
    """Keep one occurrence of each group of similar lines: the first by id, then by place in the text.

    Lines without a word always stay, and so do texts without lines to drop, nulls too.  Rows that
    are equal in every column keep the same lines.  lost: name of a column to add, with the number
    of lines that a document lost.  keep_emptied: whether documents stay that lost all their words.
    """
    keyed = docs.select(F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id")).alias("rank"),
                        row_hash(docs).alias("row_key"), text_key(text).alias("text_key"),
                        whole_text(text).alias("text"), F.col(text).isNull().alias("missing"),
                        F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text]).alias("row"))
    rank = keyed.schema["rank"].dataType.simpleString()
    lines = stored(keyed.select("rank", *ROW, "text").mapInArrow(
        hashed_lines, f"rank {rank}, row_key bigint, text_key binary, number int, line bigint, signature binary"), "lines")
    first = F.struct("rank", *ROW, "number")
    distinct = stored(lines.groupBy("line").agg(F.min(first).alias("first"), F.count("*").alias("times"),
                                                F.first("signature").alias("signature")), "distinct-lines")
    groups = line_groups(keyed.select(*ROW, "text"), distinct)
    seen = stored(distinct.drop("signature").join(groups, "line", "left").filter("times > 1 or group is not null")
                  .withColumn("group", F.coalesce("group", "line")), "seen")
    kept = seen.groupBy("group").agg(F.min("first").alias("kept"), F.sum("times").alias("times")).filter("times > 1")
    kept = stored(seen.select("line", "group").join(kept, "group").select("line", "kept"), "kept-lines")
    spare = (lines.join(kept, "line").filter(first != F.col("kept"))
             .groupBy(*ROW).agg(F.collect_set("number").alias("dropped")))
    rebuilt = StructType([keyed.schema["row"], StructField("text", StringType()), StructField("lost", IntegerType()),
                          StructField("missing", BooleanType())])
    left = (keyed.join(stored(spare, "spare-lines"), ROW, "left").select("row", "text", "missing", "dropped")
            .mapInArrow(without_lines, rebuilt))
    if not keep_emptied:
        left = left.filter((F.col("lost") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    columns = [F.when(F.col("missing"), None).otherwise(F.col("text")).alias(text) if name == text
               else F.col(f"row.`{name}`").alias(name) for name in docs.columns]
    return left.select(*columns, *[F.col("lost").alias(name) for name in (lost,) if name])
