"""Benchmark decontamination that also catches re-parameterised questions.

Texts and benchmark items are read as templates: a number, a name or a unit of measure
becomes a placeholder of its type, called a slot; other words stay, in lower case.  Slots of one
type in a row are one slot, so ``48`` may become ``1,200`` and one name two.  Each text is read
twice: with capitalised words as names, but for common words that open a sentence, and without
regard to case, for copies in capitals or title case.  Runs of template words are hashed and joined between corpus and
benchmark.  Matches that lie on one diagonal (the same distance between place in the text and
place in the item), or on neighbouring ones as words are added or left out, belong to one copy.
A copy counts if it covers enough of the item and its slots are filled consistently:
wherever the item repeats a value, the text repeats what stands for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.rows import text_key, whole_text
from retailflow.llm.storage import stored
from retailflow.llm.words import PUNCTUATION, bounded, mix, scan_words, shingles, span_hashes

WINDOW_WORDS = 8
#: The part of an item's windows that one copy must match.
COVERAGE = 0.4
#: Windows need this many words that aren't slots.
LEAST_WORDS = 4
#: Diagonals up to this far apart belong to one copy.
GAP = 4
#: Size of the map of benchmark hashes by which windows are sifted before the join.
SIEVE_BITS = 1 << 22

UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds "
         "ton tons ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day days "
         "week weeks month months year years cent cents dollar dollars euro euros usd eur gbp percent degrees mph kmh").split()
NUMBERS = ("one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty sixty seventy eighty "
           "ninety hundred thousand million dozen half twice").split()
#: A capital tells a name, but for these words at the start of a sentence.
OPENINGS = ("a about after all an and another any are as at because before both but by can could did do does during each either "
            "every find first for from given had has have he her here his how i if in is it its just last later let many more most "
            "my next no not now of on once only or our out over please she should since so some suppose that the their then there "
            "these they this those through to today together tomorrow under until use was we were what when where which while who "
            "whose why will with without would write yesterday yet you your").split()
#: These are names in the reading without capitals too.
FIRST_NAMES = ("james john robert michael david william mary patricia jennifer linda elizabeth susan sarah anna emma olivia "
               "sophia tom tim bob alice jack jane peter paul mark lisa kate alex sam ben maria jose carlos natalia").split()


def known(words: list[str]) -> np.ndarray:
    """Sorted hashes of a word list."""
    found = scan_words(pa.array(words))
    return np.sort(span_hashes(found.data, found.start, found.end))


class Templates(NamedTuple):
    """Template words of a batch of texts, each row of slots counting as one word.

    word: hashes.  slots: hashes of what fills a slot, 0 elsewhere.  first: the first word of each text.
    """

    word: np.ndarray
    slots: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ``size`` words with enough that aren't slots: hash, first word, number of words.

        A text with fewer words is a single run.
        """
        windows, at = shingles(self.word, self.first, size)
        ends = np.minimum(at + size, self.first[np.searchsorted(self.first, at, "right")])
        literal = np.r_[0, np.cumsum(self.slots == 0)]
        enough = literal[ends] - literal[at] >= LEAST_WORDS
        return windows[enough], at[enough], (ends - at)[enough]


def templates(column: pa.Array, capitals: bool) -> Templates:
    """Read texts as templates; capitals: whether capitals tell names."""
    plain = scan_words(column, between=PUNCTUATION)
    lower = scan_words(column, lower=True, between=PUNCTUATION)
    value = span_hashes(lower.data, lower.start, lower.end)
    if not len(value):
        return Templates(value, value, lower.first)
    initial = plain.data[plain.start]
    capital = (initial >= 65) & (initial <= 90)
    opening = np.zeros(len(value), bool)
    opening[lower.first[:-1][np.diff(lower.first) > 0]] = True
    stops = np.r_[0, np.cumsum(np.isin(plain.data, np.frombuffer(b".!?:\n\"", np.uint8)))]
    opening[1:] |= stops[plain.start[1:]] > stops[plain.end[:-1]]
    number = ((initial >= 48) & (initial <= 57)) | np.isin(value, known(NUMBERS))
    unit = np.isin(value, known(UNITS))
    name = (capital & ~(opening & np.isin(value, known(OPENINGS))) & capitals) | np.isin(value, known(FIRST_NAMES))
    kind = np.select([number, unit, name], [1, 2, 3], 0)
    begins = np.ones(len(kind), bool)
    begins[1:] = (kind[1:] == 0) | (kind[1:] != kind[:-1])
    begins[lower.first[:-1][np.diff(lower.first) > 0]] = True
    at = np.flatnonzero(begins)
    number = np.arange(len(kind)) - np.repeat(at, np.diff(np.r_[at, len(kind)]))
    slots = np.where(kind[at] > 0, np.add.reduceat(mix(value + number.astype(np.uint64)), at), np.uint64(0))
    word = np.where(kind[at] > 0, mix(kind[at].astype(np.uint64)), value[at])
    return Templates(word, slots, np.r_[0, np.cumsum(begins)][lower.first])


WINDOWS = "capitals boolean, window bigint, place bigint, words int, slots array<bigint>"


def template_windows(sizes: list[int], sieve: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows of each text: its key, whether capitals tell names, the window's hash, place and length, and the values of its slots.

    sizes: lengths of the windows.  sieve: bits of the hashes looked for; other windows are left out.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, capitals in ((batch, x) for batch in bounded(batches, "text") for x in (True, False)):
            read = templates(batch.column("text"), capitals)
            padded = np.r_[read.slots, np.zeros(WINDOW_WORDS, np.uint64)].view(np.int64)
            for size in sizes:
                window, at, words = read.windows(size)
                window = mix(window + np.uint64(capitals))
                if sieve is not None:
                    place = window % np.uint64(SIEVE_BITS)
                    wanted = (sieve[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    window, at, words = window[wanted], at[wanted], words[wanted]
                owner = np.searchsorted(read.first, at, "right") - 1
                values = np.where(np.arange(WINDOW_WORDS) < words[:, None], padded[at[:, None] + np.arange(WINDOW_WORDS)], 0)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW_WORDS), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(owner)), pa.array(np.full(len(at), capitals)), pa.array(window.view(np.int64)),
                     pa.array((at - read.first[owner]).astype(np.int64)), pa.array(words.astype(np.int32)), lists],
                    names=["key", "capitals", "window", "place", "words", "slots"])
    return windows


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", id: str = "doc_id",
                 item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Texts that hold benchmark items: ``(text_key, items)``, one row per text that holds any.

    ``items`` are the ids of the items, sorted, each once.  Items shorter than a window are looked for
    as a whole; items with fewer than ``LEAST_WORDS`` words that aren't slots can't be found.  Null
    texts and items hold nothing.  Repeated texts have one row, and repeated items count once.
    """
    items = benchmark.select(F.struct(F.col(item_id).alias("id"), text_key(item_text).alias("text")).alias("key"),
                             whole_text(item_text).alias("text")).distinct()
    kind = items.schema["key"].dataType.simpleString()
    wanted = stored(items.mapInArrow(template_windows([WINDOW_WORDS]), f"key {kind}, {WINDOWS}"),
                    "benchmark-windows")
    sizes = wanted.groupBy("key", "capitals").agg(F.countDistinct("place").alias("windows"))
    wanted = stored(wanted.join(sizes, ["key", "capitals"]).select(F.col("key").alias("item"), "windows", "window", "words", F.col("place").alias("item_place"),
                                                     F.col("slots").alias("item_slots")), "benchmark-windows")
    places = wanted.select(F.expr(f"cast(window & {SIEVE_BITS - 1} as int)").alias("place")).distinct().toPandas()["place"]
    sizes = {row["words"] for row in wanted.select("words").distinct().collect()} | {WINDOW_WORDS}
    bits = np.zeros(SIEVE_BITS, np.uint8)
    bits[places.to_numpy(np.int64)] = 1
    texts = docs.select(text_key(text).alias("key"), whole_text(text).alias("text"))
    found = texts.mapInArrow(template_windows(sorted(sizes), np.packbits(bits, bitorder="little")), f"key binary, {WINDOWS}")
    filled = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)
    # The hash of a window tells the two readings apart, so only windows of one reading join.
    copy = ["key", "item", "capitals", "windows"]
    diagonals = (found.dropDuplicates(["key", "capitals", "place", "words"]).join(wanted, ["window", "words"])
                 .groupBy(*copy, (F.col("place") - F.col("item_place")).alias("diagonal"))
                 .agg(F.collect_set("item_place").alias("matched"), F.array_distinct(F.flatten(F.collect_set(filled))).alias("filled")))
    near = Window.partitionBy("key", "item", "capitals").orderBy("diagonal")
    merged = (diagonals.withColumn("apart", (F.col("diagonal") - F.lag("diagonal").over(near) > GAP).cast("int"))
              .withColumn("part", F.coalesce(F.sum("apart").over(near), F.lit(0))))
    union = lambda name: F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
    consistent = F.size("filled") == F.size(F.array_distinct(F.transform("filled", lambda x: x["item_slots"])))
    whole = consistent & (F.size("matched") >= COVERAGE * F.col("windows"))
    # A passage that the item repeats can also match beside its own diagonal, so one diagonal is enough.
    copies = (merged.withColumn("alone", whole).groupBy(*copy, "part")
              .agg(union("matched"), union("filled"), F.max("alone").alias("alone")).filter(F.col("alone") | whole))
    return copies.groupBy(F.col("key").alias("text_key")).agg(F.sort_array(F.collect_set("item.id")).alias("items"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per document: its id, whether it is contaminated, and the ids of the items it holds."""
    items = stored(contaminated(docs, benchmark, text), "contaminated")
    return (docs.select(F.col(id).alias(id), text_key(text).alias("text_key")).join(items, "text_key", "left")
            .select(id, F.col("items").isNotNull().alias("contaminated"), "items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    items = stored(contaminated(docs, benchmark, text).select("text_key"), "contaminated")
    return docs.select(text_key(text).alias("text_key"), F.struct("*").alias("row")).join(items, "text_key", "left_anti").select("row.*")
