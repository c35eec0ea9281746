"""The alert relay: consume the outbox, dead-letter bad messages, publish the rest.

A message is valid when its body is one JSON value, optionally surrounded by white
space; the bare words NaN, Infinity and -Infinity count as numbers and an object
may repeat a field name.  Spark's own JSON parsers reject some of these and accept
trailing text, so the check runs in a vectorised Pandas UDF over Arrow batches,
with Python's standard JSON decoder as the per-value helper.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailflow.streaming import versions
from retailflow.streaming.sources import read_stream, run_to_end, start

# Subject every relayed message is published under.
RELAY_SUBJECT = "SQS to SNS Alert"


def _body_readers():
    """Build the functions that read message bodies, and the UDFs over them.

    Nested functions are shipped to the Python workers by value, so executors
    need only the standard library and pandas, not this package.
    """
    def readers():
        import json
        import re

        # Numbers are only recognised, not converted: their length has no limit.
        decoder = json.JSONDecoder(parse_int=str)
        skip = re.compile(r"[ \t\n\r]*").match
        name = re.compile(r'[ \t\n\r]*(?=")').match
        colon = re.compile(r"[ \t\n\r]*:[ \t\n\r]*").match
        token = re.compile(r'"(?:[^"\\]|\\.)*"|[][{}:,]|[^][{}:," \t\n\r]+', re.DOTALL).finditer

        def field(body: str, at: int) -> int:
            """Where the value of the field that begins at ``at`` begins."""
            if not (found := name(body, at)):
                raise ValueError("a field needs a name")
            _, at = decoder.raw_decode(body, found.end())
            if not (found := colon(body, at)):
                raise ValueError("a field needs a value")
            return found.end()

        def nests(body: str) -> bool:
            """Whether a deeply nested body is one JSON value: open brackets are kept in a list."""
            closing, at = [], skip(body).end()
            while True:
                if body[at:at + 1] in ("[", "{"):
                    closing.append("]" if body[at] == "[" else "}")
                    at = skip(body, at + 1).end()
                    if body[at:at + 1] != closing[-1]:
                        at = field(body, at) if closing[-1] == "}" else at
                        continue
                else:
                    _, at = decoder.raw_decode(body, at)
                at = skip(body, at).end()
                while closing and body[at:at + 1] == closing[-1]:
                    closing.pop()
                    at = skip(body, at + 1).end()
                if not closing:
                    return at == len(body)
                if body[at:at + 1] != ",":
                    return False
                at = skip(body, at + 1).end()
                at = field(body, at) if closing[-1] == "}" else at

        def outer_fields(body: str) -> dict:
            """The fields of a valid, deeply nested object; nested values are left out as None."""
            found, depth, key, before = {}, 0, None, ""
            for part in token(body):
                text = part[0]
                if depth == 1 and body.lstrip()[:1] == "{":
                    if before in ("{", ",") and text[0] == '"':
                        key = decoder.decode(text)
                    elif before == ":":
                        found[key] = None if text in ("{", "[") else decoder.decode(text)
                depth += (text in ("{", "[")) - (text in ("}", "]"))
                before = text
            return found

        def value(body: object) -> tuple[bool, object]:
            """Whether a body is one JSON value, and the value; whole numbers come as text."""
            if not isinstance(body, str):
                return False, None
            try:
                try:
                    return True, decoder.decode(body)
                except RecursionError:
                    return (True, outer_fields(body)) if nests(body) else (False, None)
            except ValueError:
                return False, None

        return value

    def valid(bodies: pd.Series) -> pd.Series:
        value = readers()
        return bodies.map(lambda body: value(body)[0]).astype(bool)

    def stores(bodies: pd.Series) -> pd.Series:
        import re

        value, number = readers(), re.compile("[0-9]{1,9}").fullmatch

        def store(body: object) -> str | None:
            fine, found = value(body)
            if not fine:
                return None
            text = found.get("store_id") if isinstance(found, dict) else None
            return text if isinstance(text, str) and number(text) else ""

        return bodies.map(store)

    return F.pandas_udf(valid, T.BooleanType()), F.pandas_udf(stores, T.StringType())


# Whether each body is exactly one JSON value (see the module docstring), and the digits of its
# store: NULL for a body that is none, '' for one without a store.
is_json_value, store_digits = _body_readers()


def judge_messages(messages: DataFrame) -> DataFrame:
    """Outbox rows with ``is_valid``; NULL and blank bodies are judged without Python."""
    body = F.col("body")
    quick_no = body.isNull() | (F.trim(body) == F.lit(""))
    return messages.withColumn("is_valid",
                               F.when(quick_no, F.lit(False)).otherwise(is_json_value(body)))


def alert_monitor(messages: DataFrame) -> DataFrame:
    """Messages and unreadable messages per day and store; copies of a message count once.

    The store is the message's top-level field ``store_id`` (the last one if repeated)
    when it is text or a number of one to nine digits, else NULL.  Bodies are valid as
    in :func:`judge_messages`.
    """
    store = F.when(F.trim("body") != "", store_digits("body"))
    return (messages.select("alert_id", "created_at", "body").dropDuplicates(["alert_id"])
            .select(F.to_date("created_at").alias("alert_date"), store.alias("_store"))
            .groupBy("alert_date", F.when(F.col("_store") != "", F.col("_store")).cast("int").alias("store_id"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("_store").isNull()).alias("invalid")))


def split_alerts(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, dead letters) from judged messages; together they hold every row once."""
    judged = messages if "is_valid" in messages.columns else judge_messages(messages)
    return judged.filter(F.col("is_valid")), judged.filter(~F.col("is_valid"))


def write_split(judged: DataFrame, valid_path: str, dead_letter_path: str) -> None:
    """Write valid messages and the dead-letter table from one judged frame.

    Both paths must be new: nothing already there is replaced.
    """
    valid, dead = split_alerts(judged)
    valid.write.mode("errorifexists").parquet(valid_path)
    dead.write.mode("errorifexists").parquet(dead_letter_path)


def read_alerts(spark: SparkSession, outbox: str, max_files: int = 10) -> DataFrame:
    """The outbox as a stream in batches of at most ``max_files`` files."""
    return read_stream(spark, outbox, "alert_outbox", max_files)


def consume_alerts(spark: SparkSession, outbox: str, sink: str, checkpoint: str,
                   max_files: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Copy the outbox stream to a Parquet sink; the file sink is exactly-once per batch."""
    stream = read_alerts(spark, outbox, max_files)
    return start(stream.writeStream.format("parquet").option("path", sink), checkpoint, trigger)


class ParquetTopic:
    """A topic kept as a Parquet table that drops repeats by ``alert_id``.

    Copies of a message are identical rows, so a repeat always carries the same
    ``created_at``.  The topic is laid out as ``created_date=<day>/batch_id=<n>``:
    a batch looks for ids already published only under the days it carries,
    and a replayed batch rewrites exactly its own folders, so nothing is
    delivered twice and the work per batch follows the batch, not the topic.
    """

    KEY = "created_date"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        distinct = (messages.dropDuplicates(["alert_id"])
                    .withColumn(self.KEY, F.to_date("created_at")).persist())
        try:
            days = [r[self.KEY] for r in distinct.select(self.KEY).distinct().collect()]
            fresh = distinct
            held = versions.read_keyed(self.spark, self.path, self.KEY, days)
            if held is not None:
                earlier = held.filter(F.col(versions.BATCH) < batch_id).select("alert_id")
                fresh = fresh.join(earlier, "alert_id", "left_anti")
            versions.write_keyed_batch(fresh.select("alert_id", "subject", "body", self.KEY),
                                       self.path, self.KEY, batch_id)
        finally:
            distinct.unpersist()

    def read(self) -> DataFrame:
        """Everything published: one row per alert id."""
        return self.spark.read.parquet(self.path).select("alert_id", "subject", "body")


def relay_batch(publish: Callable[[DataFrame, int], None], dead_letters: str,
                subject: str = RELAY_SUBJECT) -> Callable[[DataFrame, int], None]:
    """The per-batch relay step for ``foreachBatch``.

    Bad messages go to the dead-letter table and valid ones are published as
    ``alert_id, created_at, subject, body`` with their original body text.  The
    batch is acknowledged (its offsets committed to the checkpoint) only after
    this returns, so a publishing error fails the batch and it is replayed on
    restart: delivery is at least once, and the sink drops repeats by
    ``alert_id``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        judged = judge_messages(batch).persist()
        try:
            valid, dead = split_alerts(judged)
            versions.write_batch(dead, dead_letters, batch_id)
            publish(valid.select("alert_id", "created_at", F.lit(subject).alias("subject"),
                                 "body"), batch_id)
        finally:
            judged.unpersist()
    return step


def relay_alerts(spark: SparkSession, outbox: str, publish: Callable[[DataFrame, int], None],
                 dead_letters: str, checkpoint: str, subject: str = RELAY_SUBJECT,
                 max_files: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Start the relay over the outbox folder."""
    stream = read_alerts(spark, outbox, max_files)
    writer = stream.writeStream.foreachBatch(relay_batch(publish, dead_letters, subject))
    return start(writer, checkpoint, trigger)


def relay_to_parquet(spark: SparkSession, outbox: str, topic: str, dead_letters: str,
                     checkpoint: str, max_files: int = 10) -> DataFrame:
    """Run the relay over everything in the outbox into a Parquet topic; return the topic."""
    sink = ParquetTopic(spark, topic)
    run_to_end(relay_alerts(spark, outbox, sink, dead_letters, checkpoint, max_files=max_files))
    return sink.read()
