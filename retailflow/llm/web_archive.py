"""Web archives (WARC 1.1) written in deterministic shards, and read back.

Pages are sorted by id over all shards, which have equally many pages each; the same pages and the
same number of shuffle partitions give the same files.  Each task writes its pages as separately
compressed records and starts a new file when one has reached its size.  Files get temporary
names of their own for every attempt; what a finished job lists is moved to its final name,
and a manifest of these files commits the archive.  Files that the manifest doesn't name are
no part of it, so lost or repeated tasks do no harm.

Of pages with the same payload only one is stored; the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.llm.rows import whole_text
from retailflow.llm.storage import stored

FILE_BYTES = 256 << 20
#: Smaller payloads are always stored.
LEAST_SHARED_BYTES = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "part int, number int, file string, written string, records bigint, bytes bigint"
RECORD = "id string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, payload binary"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path)


def sha1(data: bytes) -> str:
    """A digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page: str | None, digest: str) -> str:
    """The same id whenever the same page is written."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page}#{digest}')}>"


def record(page: dict, date: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP header but not the payload."""
    payload, revisit = page["payload"] or b"", page["refers_to"] is not None
    size, digest = (page["size"], page["digest"]) if revisit else (len(payload), hashlib.sha1(payload).hexdigest())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_id(page["id"], digest), "WARC-Date": date,
        "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20\x7f<>]", lambda m: quote(m[0]), page["url"]), "Page-ID": page["id"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), "WARC-Block-Digest": sha1(block),
        "WARC-Profile": REVISIT if revisit else None, "WARC-Refers-To": record_id(page["refers_to"], digest) if revisit else None,
        "Refers-To-Page": page["refers_to"], "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_part(folder: str, date: str, file_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write the pages of one task into files under ``folder``, and list them."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = located(folder)
        part, attempt = TaskContext.get().partitionId(), uuid4().hex
        files, out = [], None
        for batch in batches:
            for k in range(len(batch)):
                if out is None:
                    name = f"{attempt}-{len(files):05d}"
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                    files.append([part, len(files), f"pages-{part:05d}-{len(files):05d}.warc.gz", name, 0, 0])
                packed = record(batch.slice(k, 1).to_pylist()[0], date)
                out.write(packed)
                files[-1][4] += 1
                files[-1][5] += len(packed)
                if files[-1][5] >= file_bytes:
                    out = out.close()
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in files], kind) for k, kind in enumerate((pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
            names=["part", "number", "file", "written", "records", "bytes"])
    return write


def move_files(source: str, target: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give listed files their final names; a file that an earlier attempt moved stays as it is."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, old = located(source)
        _, new = located(target)
        for batch in batches:
            for written, file in zip(batch.column("written").to_pylist(), batch.column("file").to_pylist()):
                if system.get_file_info(f"{old}/{written}").type != fs.FileType.NotFound:
                    system.move(f"{old}/{written}", f"{new}/{file}")
            yield batch
    return move


def spread(files: DataFrame) -> DataFrame:
    """A list of files with about one file per task."""
    return files.repartition(max(1, min(files.count(), 10_000)))


def shard_starts(keys: DataFrame, order: list[str], shards: int) -> list[Row]:
    """The first key of each shard but the first, so that shards have equally many rows.

    Sorted partitions are counted, one number a partition, which gives each row its exact
    place among all rows: the result doesn't depend on how the rows were partitioned.
    """
    placed = (keys.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()).checkpoint())
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    size = max(-(-placed.count() // shards), 1)
    place = F.col("place") - F.col("first") + F.col("before")
    starts = placed.join(F.broadcast(parts), "part").filter((place > 0) & (place % size == 0))
    return starts.orderBy(*order).select(*order).collect()


def shard_number(starts: list[Row]) -> Callable[[pd.DataFrame], pd.Series]:
    """Tell the shard of each key, given as a table of its columns."""
    first = [tuple(row) for row in starts]

    def number(keys: pd.DataFrame) -> pd.Series:
        return pd.Series([bisect_right(first, key) for key in keys.itertuples(index=False, name=None)], dtype="int32")
    return number


def write_archive(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
                  date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` as archive files into the new folder ``path`` and return the manifest.

    Null html is an empty payload; null ids and addresses are left out of the record.  Of equal
    payloads of at least 1000 bytes, that of the largest id is stored (repeated rows with that id
    each are); without any id, all are.
    """
    payload = whole_text(html)
    rows = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).cast("long").alias("size"), payload.cast("binary").alias("payload"))
    # Keys without nulls, by which pages are sorted.
    order = ["known", "key", "digest", "address"]
    rows = (rows.withColumn("known", F.col("id").isNotNull()).withColumn("key", F.coalesce("id", F.lit(0).cast(pages.schema[id].dataType)))
            .withColumn("address", F.coalesce("url", F.lit(""))))
    keys = stored(rows.select("id", "size", *order), "page-keys")
    shared = stored(keys.filter(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
                    .agg(F.max("id").alias("holder"), F.count("*").alias("pages")).filter("pages > 1").drop("pages"), "shared-payloads")
    revisit = F.col("holder").isNotNull() & ~F.col("id").eqNullSafe(F.col("holder"))
    ready = rows.join(shared, "digest", "left").select(
        "id", "url", "size", *order, F.when(~revisit, F.col("payload")).alias("payload"), F.when(revisit, F.col("holder")).cast("string").alias("refers_to"))
    shards = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = shard_starts(keys.select(*order), order, shards)
    shard = F.pandas_udf(shard_number(starts), "int")(F.struct(*order))
    ready = ready.repartitionById(len(starts) + 1, shard).sortWithinPartitions(*order, "url").withColumn("id", F.col("id").cast("string"))
    system, folder = located(path)
    writing = f"{path}/writing-{uuid4().hex}"
    system.create_dir(located(writing)[1], recursive=True)
    parts = stored(ready.mapInArrow(write_part(writing, date, file_bytes), MANIFEST), "archive-parts")
    spread(parts).mapInArrow(move_files(writing, path), MANIFEST).drop("written").write.parquet(f"{path}/manifest")
    system.delete_dir(located(writing)[1])
    return pages.sparkSession.read.parquet(f"{path}/manifest")


def records(stream: pa.NativeFile) -> Iterator[bytes]:
    """Decompressed records of an archive file, one at a time."""
    opened, parts = zlib.decompressobj(31), []
    while data := stream.read(1 << 20):
        while data:
            parts.append(opened.decompress(data))
            data = opened.unused_data
            if opened.eof:
                yield b"".join(parts)
                opened, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("an archive file ends inside a record")


def parsed(data: bytes) -> dict:
    """The fields of a record, after checking its length and digests."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    stored_here = fields["WARC-Type"] == "response"
    if rest[len(block):] != b"\r\n\r\n" or sha1(block) != fields["WARC-Block-Digest"] or stored_here and sha1(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"id": fields.get("Page-ID"), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), "record_type": fields["WARC-Type"],
            "refers_to": fields.get("Refers-To-Page"), "payload": payload if stored_here else None}


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a committed archive; payloads: whether to return what pages hold."""
    kinds = pa.schema([("id", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = located(path)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with system.open_input_stream(f"{base}/{file}", compression=None) as stream:
                    rows, held = [], 0
                    for data in records(stream):
                        rows.append(parsed(data) | ({} if payloads else {"payload": None}))
                        held += len(data) if payloads else 500
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return spread(spark.read.parquet(f"{path}/manifest").select("file")).mapInArrow(read, RECORD)
