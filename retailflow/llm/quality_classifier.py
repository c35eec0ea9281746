"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words; only the document has a label.  A small network
encodes every passage, gated attention weighs the passages, and the weighted mean is scored.
The network is trained on a bounded sample of labelled documents; scoring runs in Arrow
batches over whole texts.  Inputs are counts of characters and words of the text alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import whole_text
from retailflow.llm.words import bounded, mix, scan_words, span_hashes

PASSAGE_WORDS = 64
#: At most this many labelled documents are used for training, and of these only such as have no
#: more than ``TRAINING_PASSAGES`` passages.
TRAINING_DOCUMENTS = 4000
TRAINING_PASSAGES = 400
ENCODED, GATES, STEPS, RATE, DECAY = 24, 12, 150, 0.03, 1e-4

#: Kinds of bytes: other, lower, upper, digit, space, line end, stop, symbol, outside ASCII.
KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
                                b".,;:!?'\"", b"#*$%&|<>@^~=+_\\/{}[]", bytes(range(128, 256))), 1):
    KIND[list(_bytes)] = _kind
KINDS = 9
HASHED = 32
FEATURES = 2 * KINDS + 7 + HASHED


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the first passage of each text; a text without words has one, all zero."""
    words = scan_words(column)
    counts = np.diff(words.first)
    pieces = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.r_[0, np.cumsum(pieces)]
    out = np.zeros((first[-1], FEATURES))
    n = len(words.start)
    if not n:
        return out, first
    owner = words.owner
    place = first[owner] + (np.arange(n) - words.first[owner]) // PASSAGE_WORDS
    rows, begins = np.unique(place, return_index=True)
    sizes = np.diff(np.r_[begins, n])
    edges = np.r_[words.start[begins], words.end[-1]]
    span = np.repeat(np.arange(len(rows)), np.diff(edges))
    kinds = KIND[words.data[edges[0]:edges[-1]]]
    chars = np.bincount(span * KINDS + kinds, minlength=len(rows) * KINDS).reshape(-1, KINDS)
    last = np.bincount(np.repeat(np.arange(len(rows)), sizes) * KINDS + KIND[words.data[words.end - 1]],
                       minlength=len(rows) * KINDS).reshape(-1, KINDS)
    value = span_hashes(words.data, words.start, words.end)
    length = (words.end - words.start).astype(float)
    again = np.r_[False, (value[1:] == value[:-1]) & (place[1:] == place[:-1])]
    ordered = np.sort(mix(value) ^ mix(place.astype(np.uint64) + np.uint64(7)))
    repeated = np.isin(mix(value) ^ mix(place.astype(np.uint64) + np.uint64(7)), ordered[1:][ordered[1:] == ordered[:-1]])
    upper = (KIND[words.data[words.start]] == 2) & (KIND[words.data[np.minimum(words.start + 1, words.end - 1)]] == 2)
    mean = np.add.reduceat(length, begins) / sizes
    out[rows] = np.column_stack([
        chars / chars.sum(axis=1, keepdims=True), last / sizes[:, None], mean,
        np.sqrt(np.maximum(np.add.reduceat(length ** 2, begins) / sizes - mean ** 2, 0)),
        np.add.reduceat(again.astype(float), begins) / sizes, np.add.reduceat(repeated.astype(float), begins) / sizes,
        np.add.reduceat(upper.astype(float), begins) / sizes, np.log1p(sizes), np.ones(len(rows)),
        np.bincount(np.repeat(np.arange(len(rows)), sizes) * HASHED + (value % np.uint64(HASHED)).astype(np.int64),
                    minlength=len(rows) * HASHED).reshape(-1, HASHED) / sizes[:, None]])
    return out, first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Encode passages, weigh them within each document, and score the documents."""
    counts, starts = np.diff(first), first[:-1]
    h = np.tanh(((x - model["mean"]) / model["scale"]) @ model["encode"] + model["encode0"])
    t, g = np.tanh(h @ model["value"]), sigmoid(h @ model["gate"])
    weight = (t * g) @ model["attend"]
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), counts))
    weight /= np.repeat(np.add.reduceat(weight, starts), counts)
    z = np.add.reduceat(weight[:, None] * h, starts, axis=0)
    return {"h": h, "t": t, "g": g, "weight": weight, "z": z, "score": sigmoid(z @ model["out"] + model["out0"])}


def trained(x: np.ndarray, first: np.ndarray, label: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Fit the network by gradient descent with momentum and scaled steps (Adam) on the log loss."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    fixed = {"mean": x.mean(axis=0), "scale": x.std(axis=0) + 1e-3}
    fit = {"encode": draw(x.shape[1], ENCODED), "encode0": np.zeros(ENCODED), "value": draw(ENCODED, GATES),
           "gate": draw(ENCODED, GATES), "attend": draw(GATES), "out": draw(ENCODED), "out0": np.zeros(())}
    scaled, counts = (x - fixed["mean"]) / fixed["scale"], np.diff(first)
    moment, power = ({k: np.zeros_like(v) for k, v in fit.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        run = forward(fixed | fit, x, first)
        h, t, g, weight, z = (run[k] for k in ("h", "t", "g", "weight", "z"))
        error = (run["score"] - label) / len(label)
        back = np.repeat(error[:, None] * fit["out"], counts, axis=0)
        pull = (back * h).sum(axis=1)
        pull = weight * (pull - np.repeat(np.add.reduceat(weight * pull, first[:-1]), counts))
        dt, dg = pull[:, None] * fit["attend"] * g * (1 - t ** 2), pull[:, None] * fit["attend"] * t * g * (1 - g)
        dh = (weight[:, None] * back + dt @ fit["value"].T + dg @ fit["gate"].T) * (1 - h ** 2)
        slope = {"encode": scaled.T @ dh, "encode0": dh.sum(axis=0), "value": h.T @ dt, "gate": h.T @ dg,
                 "attend": (t * g).T @ pull, "out": z.T @ error, "out0": error.sum()}
        for k, value in fit.items():
            grad = slope[k] + DECAY * value
            moment[k] = 0.9 * moment[k] + 0.1 * grad
            power[k] = 0.999 * power[k] + 0.001 * grad ** 2
            fit[k] = value - RATE * (moment[k] / (1 - 0.9 ** step)) / (np.sqrt(power[k] / (1 - 0.999 ** step)) + 1e-8)
    return fixed | fit


def train_classifier(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", label: str = "quality",
                     documents: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray] | float:
    """Train on a sample of at most ``documents`` labelled rows, the same at each run.

    Rows without a label or without a document aren't used.  With a single kind of label there is
    nothing to learn: its share (0 or 1, or 0.5 without labels) is returned and becomes every score.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(id).isNotNull()).groupBy(F.col(id).alias("id"))
              .agg(F.max(label).alias("label")).orderBy(F.xxhash64("id"), "id").limit(documents))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            x, first = passages(batch.column("text"))
            keep = np.diff(first) <= TRAINING_PASSAGES
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").filter(pa.array(keep)), batch.column("label").filter(pa.array(keep)),
                 pa.array([x[a:b].astype(np.float32).tobytes() for a, b, k in zip(first, first[1:], keep) if k], pa.binary())],
                names=["id", "label", "bag"])

    rows = docs.select(F.col(id).alias("id"), whole_text(text).alias("text")).join(chosen, "id").select(
        F.col("id").cast("string"), F.col("label").cast("int"), "text")
    sample = rows.mapInArrow(bags, "id string, label int, bag binary").toPandas().sort_values(["id", "bag"])
    target = (sample["label"].to_numpy() > 0).astype(float)
    if len(set(target)) < 2:
        return float(target.mean()) if len(target) else 0.5
    bag = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in sample["bag"]]
    return trained(np.concatenate(bag).astype(float), np.r_[0, np.cumsum([len(x) for x in bag])], target)


def scorer(model: dict[str, np.ndarray] | float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add ``score`` to batches and leave out their ``text``."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            score = (np.full(len(batch), model) if isinstance(model, float)
                     else forward(model, *passages(batch.column("text")))["score"])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score)], names=["row", "score"])
    return scores


def score_documents(docs: DataFrame, model: dict[str, np.ndarray] | float, text: str = "text") -> DataFrame:
    """Each document's columns in ``row``, and its ``score`` from 0 to 1, higher for better quality."""
    rows = docs.select(F.struct("*").alias("row"), whole_text(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(scorer(model), f"row {kind}, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Score every document with a model that a third of the labels, held out by id, never reaches.

    One row per document: ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    fold = F.coalesce(F.crc32(F.col(id).cast("string")) % 3 == 1, F.lit(False))
    model = train_classifier(docs, labels.filter(~fold), text, id)
    rows = docs.select(F.struct(F.col(id).alias("id"), fold.alias("held_out")).alias("row"), whole_text(text).alias("text"))
    scored = rows.mapInArrow(scorer(model), f"row {rows.schema['row'].dataType.simpleString()}, score double")
    return scored.select(F.col("row.id").alias(id), "row.held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
