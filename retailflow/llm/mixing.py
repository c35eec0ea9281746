"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken the same number of times: the source's
target size over its size.  Documents of a source stand in one order, by size and then at
random; expected copies are summed along it, one random offset is added, and a document is
taken once for each whole number that its part of the sum crosses.  Neighbours are of
similar size, so what is taken comes near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.rows import row_hash, whole_text
from retailflow.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Fractions of a copy that sums are kept in, so that they are exact in any order.
UNIT_BITS = 20
#: Parts that documents of one source and similar size are numbered in.
PARTS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target sizes of sources that together keep the size of the corpus: ``(source, source_size, target)``.

    sizes: ``source`` and ``source_size``, one row per source.  Sources take the weights in turn, in
    the order of their names, null last.  No target is above ``most`` times its source's size; what is
    over goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int")))
    # Sources reach their limits in the order of limit over weight.  With those before one at
    # their limits, the rest gets `level` per unit of weight; the true level is the highest.
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(every) - full) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mixed(docs: DataFrame, text: str = "text", source: str = "source", weights: Sequence[float] = WEIGHTS,
          most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``(row, size, source_size, target, copies)``.

    ``row`` holds the document's columns, ``size`` is its number of words (null text: 0).  No document
    is taken more than ``most`` times; those of a source without words are not taken.  The same
    documents and seed give the same mix, in whatever order they are read.
    """
    size = F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("source"), size.alias("size"),
                       F.xxhash64(F.lit(seed), row_hash(docs)).alias("draw"))
    rows = rows.withColumns({"source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
                             "class": F.floor(20 * F.log1p("size")).cast("int"), "part": F.pmod("draw", F.lit(PARTS)).cast("int")})
    keys = ["source_key", "class", "part"]
    counts = stored(rows.groupBy(*keys, "source").agg(F.count("*").alias("rows"), F.sum("size").alias("size")), "mix-counts")
    targets = source_targets(counts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    units = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * (1 << UNIT_BITS)).cast("long")).otherwise(0)
    rates = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "source_size", "target",
                           units.alias("units"), F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << UNIT_BITS)).alias("offset"))
    earlier = Window.partitionBy("source_key").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select(*keys, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")).join(rates, "source_key"), "mix-starts")
    number = F.col("before") + F.row_number().over(Window.partitionBy(*keys).orderBy("size", "draw"))
    upto = number * F.col("units") + F.col("offset")
    copies = F.shiftright(upto, UNIT_BITS) - F.shiftright(upto - F.col("units"), UNIT_BITS)
    return rows.drop("source").join(starts, keys).select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns."""
    taken = mixed(docs, text, source, **options).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).select("row.*")


def mix_report(docs: DataFrame, text: str = "text", source: str = "source", id: str = "doc_id", **options) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and the words taken from it."""
    thin = docs.select(id, source, text)
    return mixed(thin, text, source, **options).select(
        F.col(f"row.{id}").alias(id), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
