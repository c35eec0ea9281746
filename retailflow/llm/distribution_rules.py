"""Quality rules by how far a text's distributions diverge from those of its language.

Two histograms describe a text: the kinds of its characters, and its most common words.  The
references are the mean histograms of all long enough documents with the same language tag.
A text far from its reference, by Jensen-Shannon distance, isn't kept.  Texts under the
minimum length aren't judged this way, as their histograms say little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import whole_text
from retailflow.llm.storage import stored
from retailflow.llm.words import SPACE, bounded, mix, scan_words, shingles, span_hashes

LEAST_WORDS = 50
MOST_REPEATED = 0.5
CHARACTER_DISTANCE = 0.25
WORD_DISTANCE = 0.5

#: The most common words of the supported languages; other words count together.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he this are or his from at which".split(),
    "es": "de la que el en y los se del las un por con no una su para es al lo como más o pero sus".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus".split(),
}

#: Kinds of characters, by byte: other, lower case, capital, digit, white space, punctuation, symbol;
#: then letters outside ASCII by their first byte (later bytes don't count).
KINDS = 8
KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r",
                                b".,;:'\"-()?!", b"#*$%&|<>[]{}@^~=+_\\/`", bytes(range(192, 256))), 1):
    KIND[list(_bytes)] = _kind
LATER = (np.arange(256) & 0xC0) == 0x80
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
#: Common words are looked up without the punctuation around them.
BETWEEN = SPACE.copy()
BETWEEN[list(b".,;:'\"()?!")] = True


def common_hashes() -> np.ndarray:
    """Sorted hashes of all common words."""
    words = scan_words(pa.array(sorted({w for found in COMMON_WORDS.values() for w in found})))
    return np.sort(span_hashes(words.data, words.start, words.end))


def summed(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between each two edges."""
    sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return sums[edges[1:]] - sums[edges[:-1]]


def repeated_lines(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each text, its lines that have a word and equal an earlier line."""
    count = len(texts) - 1
    breaks = np.flatnonzero(data == 10)
    owner = np.r_[np.arange(count), np.searchsorted(texts, breaks, "right") - 1]
    start, end = np.r_[texts[:-1], breaks + 1], np.r_[texts[1:], breaks]
    start, end = np.sort(start), np.sort(end)
    owner = np.sort(owner)
    words = np.r_[0, np.cumsum(~SPACE[data], dtype=np.int64)]
    worded = words[end] > words[start]
    start, end, owner = start[worded], end[worded], owner[worded]
    value = mix(span_hashes(data, start, end) ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first = np.unique(value, return_index=True)
    again = np.ones(len(value), bool)
    again[first] = False
    return np.bincount(owner[again], minlength=count)


def repeated_words(value: np.ndarray, first: np.ndarray, owner: np.ndarray, size: int = 3) -> np.ndarray:
    """For each text, its words in a run of ``size`` words that the text holds twice or more."""
    run, at = shingles(value, first, size)
    run = mix(run ^ mix(owner[at].astype(np.uint64) + np.uint64(1)))
    _, number, times = np.unique(run, return_inverse=True, return_counts=True)
    starts = np.zeros(len(value), np.int64)
    starts[at[(times[number] > 1) & (np.diff(first)[owner[at]] >= size)]] = 1
    covered = np.convolve(starts, np.ones(size, np.int64))[:len(value)] if len(value) else starts
    return np.bincount(owner[covered > 0], minlength=len(first) - 1)


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and the two histograms of each text."""
    common = common_hashes()
    for batch in bounded(batches, "text", rows=2000):
        words = scan_words(batch.column("text"))
        count = len(batch)
        edges = np.searchsorted(words.start, words.texts)
        value = span_hashes(words.data, words.start, words.end)
        owner = words.owner
        lengths = summed(~LATER[words.data] & ~SPACE[words.data], words.texts)
        text = np.repeat(np.arange(count), np.diff(words.texts))
        seen = ~LATER[words.data]
        kinds = np.bincount(text[seen] * KINDS + KIND[words.data[seen]], minlength=count * KINDS).reshape(-1, KINDS)
        plain = scan_words(batch.column("text"), lower=True, between=BETWEEN)
        known = span_hashes(plain.data, plain.start, plain.end)
        place = np.searchsorted(common, known)
        place = np.where(common[np.minimum(place, len(common) - 1)] == known, place, len(common))
        usual = np.bincount(plain.owner * (len(common) + 1) + place, minlength=count * (len(common) + 1)).reshape(count, -1)
        shares = [pa.ListArray.from_arrays(pa.array(np.arange(count + 1, dtype=np.int32) * x.shape[1]),
                                           pa.array((x / np.maximum(x.sum(axis=1, keepdims=True), 1)).astype(np.float32).ravel()))
                  for x in (kinds, usual)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *[pa.array(x.astype(np.int64)) for x in (
                np.diff(edges), lengths, summed(SYMBOL[words.data], words.texts), repeated_lines(words.data, words.texts),
                repeated_words(value, words.first, owner))], *shares],
            names=["row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kinds", "usual"])


def divergence(own: str, reference: str) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms."""
    part = "if({0} > 0, {0} * log2(2 * {0} / (p + q)), 0D)"
    total = f"aggregate(zip_with({own}, {reference}, (p, q) -> {part.format('p')} + {part.format('q')}), 0D, (x, y) -> x + y)"
    return F.sqrt(F.greatest(F.expr(total) / 2, F.lit(0.0)))


def mean_histogram(name: str, length: int) -> Column:
    """The mean of histograms over a group."""
    return F.array(*[F.avg(F.col(name)[k]) for k in range(length)])


def judge_documents(docs: DataFrame, text: str = "text", lang: str = "lang", id: str = "doc_id") -> DataFrame:
    """Counts, distances and verdict of every document.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated runs of three.
    ``kept``: false if that failed or a distance to the language's reference is too large.  A language
    without a long enough document has no reference, and its documents aren't judged by distance.
    Null texts are empty; documents without a language tag share a reference.
    """
    rows = docs.select(F.struct(F.col(id).alias("id"), F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang")).alias("row"),
                       whole_text(text).alias("text"))
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    found = stored(rows.mapInArrow(measured, f"row {rows.schema['row'].dataType.simpleString()}, {counts}, "
                                             "kinds array<float>, usual array<float>"), "histograms")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    reference = stored(found.filter(~failed).groupBy("row.lang").agg(
        mean_histogram("kinds", KINDS).alias("all_kinds"), mean_histogram("usual", len(common_hashes()) + 1).alias("all_usual")), "references")
    far = (F.col("character_distance") > CHARACTER_DISTANCE) | (F.col("word_distance") > WORD_DISTANCE)
    return (found.join(reference, found["row.lang"] == reference["lang"], "left")
            .withColumns({"base_failed": failed, "character_distance": divergence("kinds", "all_kinds"),
                          "word_distance": divergence("usual", "all_usual")})
            .select(F.col("row.id").alias(id), *[x.split()[0] for x in counts.split(", ")], "base_failed",
                    (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "character_distance", "word_distance"))
