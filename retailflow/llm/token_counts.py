"""Token counts of a byte-level byte-pair encoding, without producing tokens.

A text is cut into pieces by the encoding's pattern.  The bytes of a piece form a linked
list; a heap holds its adjacent pairs by merge rank, and the lowest is merged until no pair
has a rank.  The count is the number of bytes less the number of merges.  Counts of pieces
are remembered per worker, up to a fixed number.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import whole_text
from retailflow.llm.words import bounded

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 800_000
#: Longer texts are cut piece by piece, shorter ones at once.
LONG_TEXT = 1 << 20


def byte_letters() -> list[str]:
    """The letter that vocabulary files write for each byte: itself if printable, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def read_merges(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Merge ranks by pair, and the strings that always are one token, from a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in spec["model"]["merges"]]
    return {pair: rank for rank, pair in enumerate(pairs)}, [x["content"] for x in spec.get("added_tokens", ())]


class PieceCounts(dict):
    """Number of tokens of a piece, worked out when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]) -> None:
        self.ranks, self.letters = ranks, byte_letters()

    def __missing__(self, piece: str) -> int:
        count = self.count([self.letters[b] for b in piece.encode()])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 100:
            self[piece] = count
        return count

    def count(self, parts: list[str | None]) -> int:
        """Merge adjacent parts by rank, leftmost first among equals, and count what is left."""
        ranks, size = self.ranks, len(parts)
        left, right = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapify(heap)
        count = size
        while heap:
            _, i, pair = heappop(heap)
            j = right[i]
            if parts[i] != pair[0] or j >= size or parts[j] != pair[1]:
                continue
            parts[i], parts[j] = pair[0] + pair[1], None
            count -= 1
            after = right[i] = right[j]
            if after < size:
                left[after] = i
                if (pair := (parts[i], parts[after])) in ranks:
                    heappush(heap, (ranks[pair], i, pair))
            before = left[i]
            if before >= 0 and (pair := (parts[before], parts[i])) in ranks:
                heappush(heap, (ranks[pair], before, pair))
        return count


def text_counter(ranks: dict[tuple[str, str], int], special: list[str]) -> Callable[[str], int]:
    """A function from a text to its number of tokens."""
    known, pattern = PieceCounts(ranks), regex.compile(PIECES)
    whole = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def plain(text: str) -> int:
        pieces = pattern.findall(text) if len(text) < LONG_TEXT else (x.group() for x in pattern.finditer(text))
        return sum(map(known.__getitem__, pieces))

    def count(text: str) -> int:
        parts = whole.split(text) if whole else [text]
        return len(parts) - 1 + sum(map(plain, parts))
    return count


#: The last encoding that this process counted with, kept with its pieces for the next task.
_LAST: dict[int, Callable[[str], int]] = {}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per document: bytes and tokens of its text, and whether it has more than ``limit`` tokens.

    tokenizer: path of a byte-level BPE file, read by the caller's process and sent to the workers.
    Null texts have no bytes and no tokens.  Special strings inside a text count as one token each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_merges(tokenizer))
    shared_id = uuid4().int

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared_id not in _LAST:
            _LAST.clear()
            _LAST[shared_id] = text_counter(*shared.value)
        count = _LAST[shared_id]
        for batch in bounded(batches, "text"):
            texts = batch.column("text")
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), sizes, pa.array([count(x.as_py()) for x in texts], pa.int64())],
                                             names=["row", "n_bytes", "n_tokens"])

    rows = docs.select(F.struct(F.col(id).alias("id")).alias("row"), whole_text(text).alias("text"))
    counted = rows.mapInArrow(counts, f"row {rows.schema['row'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("row.id").alias(id), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
