"""Keys of texts and rows that don't depend on ids, which may be null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(text: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def text_key(text: str = "text") -> Column:
    """16 bytes that tell texts apart."""
    return F.unhex(F.md5(whole_text(text)))


def row_hash(table: DataFrame) -> Column:
    """64 bits over all columns that have an order (maps and variants have none)."""
    kinds = {name: kind for name, kind in table.dtypes if "map<" not in kind and "variant" not in kind}
    return F.xxhash64(*[F.col(f"`{name}`") for name in kinds])
