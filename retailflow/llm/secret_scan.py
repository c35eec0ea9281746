"""Secrets in texts, with weak candidates that count only beside their complement.

Three patterns are strong enough alone: an assignment to a name like ``password``, an access
key, and a long run of hex digits.  Weaker candidates are parts of a credential: access
identifiers, random-looking strings and endpoints.  An interval join links parts within a
scope of some hundred characters; a part is reported only if a complementary one is near:
an identifier or endpoint beside a secret, or a secret beside one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.rows import text_key, whole_text
from retailflow.llm.storage import stored

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kinds in the order they are listed in: pattern, group whose length counts, and least length.
STRONG = {"assign": (ASSIGN, 2, 8), "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]{32,}", 0, 32)}
WEAK = {
    "identifier": (r"""(?i)\b(?:user(?:name)?|login|client_?id|account_?id|access_?key_?id)["']?\x20{0,3}[:=]\x20{0,3}["']?[A-Za-z0-9@._-]{3,}""", 0, 1),
    "random": (r"\b(?=[A-Za-z]{0,40}[0-9])(?=[a-z0-9]{0,40}[A-Z])(?=[A-Z0-9]{0,40}[a-z])[A-Za-z0-9]{20,}\b", 0, 20),
    "endpoint": (r"(?:https?|postgres|postgresql|mysql|mongodb|redis|amqp|ftp|ssh)://[^\s\"'<>]+", 0, 1),
}
SECRETS = ["assign", "hex", "random"]
SCOPE = 300
ORDER = [*STRONG, *WEAK]


def matches(text: str, kinds: dict[str, tuple[str, int, int]]) -> F.Column:
    """For each kind, its matches from left to right: length of the text before each, its own, and the length that counts."""
    found = []
    for kind, (pattern, group, _) in kinds.items():
        whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
        sizes = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted")),
                            lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("size"), F.length(x["counted"]).alias("counted")))
        found.append(F.struct(F.lit(kind).alias("kind"), F.when(F.col(text).rlike(pattern), sizes).alias("sizes")))
    return F.filter(F.array(*found), lambda x: x["sizes"].isNotNull())


def placed(texts: DataFrame) -> DataFrame:
    """Spans ``(text_key, kind, start, end)`` in characters, end exclusive, of matches that are long enough.

    texts: ``text_key`` and ``found``, each text once.
    """
    each = (texts.select("text_key", F.explode("found").alias("one")).select("text_key", "one.kind", F.posexplode("one.sizes").alias("number", "x"))
            .filter("x.size is not null"))
    before = Window.partitionBy("text_key", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("x.gap") + F.col("x.size")).over(before)
    least = F.create_map(*[F.lit(v) for kind, (_, _, size) in {**STRONG, **WEAK}.items() for v in (kind, size)])
    return (each.withColumn("end", end).filter(F.col("x.counted") >= least[F.col("kind")])
            .select("text_key", "kind", (F.col("end") - F.col("x.size")).alias("start"), "end"))


def linked(spans: DataFrame) -> DataFrame:
    """Strong spans, and weak ones with a complementary part within the scope, counted from end to start.

    A part is in every cell of the text that it touches, and looked for up to the scope on both sides.
    """
    secret = F.col("kind").isin(SECRETS)
    cells = lambda low, high: F.explode(F.sequence(F.floor(low / SCOPE), F.floor(high / SCOPE))).alias("cell")
    start, end = F.col("start"), F.col("end")
    near = spans.select("text_key", cells(start - SCOPE, end + SCOPE), start.alias("from"), end.alias("to"), secret.alias("other_secret"))
    weak = (spans.filter(F.col("kind").isin(list(WEAK)))
            .select("text_key", "kind", "start", "end", secret.alias("secret"), cells(start, end)).alias("p"))
    gap = F.greatest("p.start", "n.from") - F.least("p.end", "n.to")
    beside = ((F.col("p.text_key") == F.col("n.text_key")) & (F.col("p.cell") == F.col("n.cell"))
              & (gap <= SCOPE) & (F.col("p.secret") != F.col("n.other_secret")))
    return (spans.filter(F.col("kind").isin(list(STRONG)))
            .union(weak.join(near.alias("n"), beside, "left_semi").select("text_key", "kind", "start", "end").distinct()))


def scan_secrets(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per document: counts of strong spans, a digest of them, and all spans.

    Spans read ``kind:start:end`` in characters from 0, ordered by start and kind.  Null texts are
    empty; a text without strong spans has the digest of the empty string.
    """
    rows = docs.select(F.col(id).alias("id"), text_key(text).alias("text_key"), whole_text(text).alias("text"))
    rows = stored(rows.select("id", "text_key", matches("text", {**STRONG, **WEAK}).alias("found")), "secret-matches")
    spans = stored(placed(rows.filter("size(found) > 0").dropDuplicates(["text_key"])), "secret-spans")
    rank = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind"))
    entry = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    strong = F.col("kind").isin(list(STRONG))
    listed = lambda column: F.array_join(F.transform(F.sort_array(F.collect_list(column)), lambda x: x["span"]), ",")
    by_text = stored(linked(spans).groupBy("text_key").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in STRONG],
        listed(F.when(strong, entry)).alias("base"), listed(entry).alias("spans")), "secrets")
    return rows.drop("found").join(by_text, "text_key", "left").select(
        F.col("id").alias(id), *[F.coalesce(f"n_{kind}", F.lit(0).cast("long")).alias(f"n_{kind}") for kind in STRONG],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
