"""Web archives (WARC 1.1): a deterministic sharded writer and a reader.

Pages are sorted by id and cut into shards of about equal payload. Each shard is
written by one task as records that are compressed one by one; a new file is
begun when the compressed size of the current one reaches its limit. Spark
writes the files under a temporary folder; they get their names only once all
are complete, and a manifest that lists them makes the archive valid. The same
pages give the same files, byte for byte.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm.common import rows_of
from stakeflow.llm.totals import running_totals
from stakeflow.sources import fs

MANIFEST = "manifest.json"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload of a shard and compressed size of a file, in bytes.
SHARD_BYTES = 64 << 20
FILE_BYTES = 16 << 20


def digest_of(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}/{digest}')}>"


def record(page: int | None, url: str | None, payload: bytes, revisits: tuple[int | None] | None, date: str) -> bytes:
    """One archive record. ``revisits`` holds the page whose response has the
    same payload, if this record is not to repeat it."""
    digest = digest_of(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisits else http + payload
    fields = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": record_id(page, digest + "/revisit" * bool(revisits)),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{digest_of(block)}",
        "Page-ID": "" if page is None else str(page),
    }
    if revisits:
        refers_to = revisits[0]
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to, digest), "Refers-To-Page-ID": "" if refers_to is None else str(refers_to)}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def compressed(data: bytes, level: int) -> bytes:
    """A gzip member without a time stamp."""
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def shard_starts(sized: DataFrame, shard_bytes: int) -> list[int]:
    """The first page id of every shard but the first. There is one for each
    ``shard_bytes`` of payload."""
    totals = running_totals(sized.groupBy("page").agg(F.sum("bytes").alias("bytes")).withColumn("all_", F.lit(0)), "all_", ["page"], "bytes", "until")
    shards = totals.groupBy(F.floor((F.col("until") - F.col("bytes")) / shard_bytes).alias("shard")).agg(F.min("page").alias("start"))
    return sorted(row["start"] for row in shards.select("start").toLocalIterator())[1:]


def write_archive(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "2024-01-01T00:00:00Z",
    least_revisit: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
    level: int = 4,
) -> list[str]:
    """Write a record for each row of ``pages`` to ``folder`` (which must not
    hold an archive yet) and return the names of the files.

    Of rows with equal payloads of at least ``least_revisit`` bytes, that with
    the smallest id is a response; the others are revisits of it. Null payloads
    are empty. Rows without an id come last. Of equal rows, one is the response.
    An empty table gives an archive without files.
    """
    spark = pages.sparkSession
    if fs.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))

    measured = pages.select("page", F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("digest"))
    starts = np.array(shard_starts(measured.where("page is not null"), shard_bytes), np.int64)
    candidates = measured.where(F.col("bytes") >= least_revisit)
    originals = candidates.groupBy("digest").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    later = F.col("page").isNull() | (F.col("page") > F.col("first"))
    revisits = candidates.join(originals.drop("rows"), "digest").where(later).select("page", "digest", "first").distinct()

    @F.pandas_udf("int")
    def shard(page: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page.to_numpy(), "right"))

    # A note about a revisit travels ahead of the page that it is about.
    notes = revisits.select("page", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "first")
    rows = notes.unionByName(pages, allowMissingColumns=True).withColumn("shard", shard(F.coalesce("page", F.lit(2**63 - 1))))
    dealt = rows.repartition("shard").sortWithinPartitions("shard", F.col("page").asc_nulls_last(), F.col("digest").asc_nulls_last(), "payload", "url")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, size, place = None, 0, 0, 0
        page, known = (), {}
        for batch in batches:
            names, places, values = [], [], []
            for this, url, data, digest, first, of in rows_of(batch, 16):
                if of != current:
                    current, number, size = of, 0, 0
                if page != (this,):
                    page, known = (this,), {}
                if data is None:
                    known[digest] = (first,)
                    continue
                key = hashlib.sha1(data).hexdigest()
                member = compressed(record(this, url, data, known.get(key), date), level)
                if len(data) >= least_revisit:
                    known.setdefault(key, (this,))
                if size and size + len(member) > file_bytes:
                    number, size = number + 1, 0
                size += len(member)
                place += 1
                names.append(f"pages-{of:06d}-{number:04d}.warc.gz")
                places.append(place)
                # The writer ends each value with a zero byte. A member of a record
                # under 16 MiB ends with one itself; others may be padded with it.
                values.append(member[:-1] if member[-1] == 0 else member)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(places, pa.int64()), pa.array(values, pa.binary())], ["file", "place", "value"])

    packed = dealt.mapInArrow(pack, "file string, place long, value binary")
    temporary = f"{folder}/_temporary-{uuid.uuid4().hex}"
    ordered = packed.sortWithinPartitions("file", "place").select("file", F.col("value").cast("string").alias("value"))
    ordered.write.partitionBy("file").option("lineSep", "\x00").text(temporary)

    names = []
    for part in fs.list_names(spark, temporary, dirs=True):
        (written,) = (n for n in fs.list_names(spark, f"{temporary}/{part}", dirs=False) if n.startswith("part-"))
        names.append(part.removeprefix("file="))
        fs.rename(spark, f"{temporary}/{part}/{written}", f"{folder}/{names[-1]}")
    fs.delete_own(spark, temporary)
    fs.touch(spark, f"{folder}/{MANIFEST}", json.dumps({"files": names}))
    return names


def members(data: bytes) -> Iterator[bytes]:
    """The decompressed members of a gzip file; zero bytes between them are padding."""
    view, at = memoryview(data), 0
    while at < len(view):
        if view[at] == 0:
            at += 1
            continue
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at == len(view):
                raise EOFError("the last record is cut off")
            # In small steps, as what follows the member is copied.
            parts.append(unpacker.decompress(view[at : at + 16_384]))
            at = min(at + 16_384, len(view))
        at -= len(unpacker.unused_data)
        yield b"".join(parts)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """page, url, record_type, refers_to, payload_digest, payload_bytes and
    payload (null for revisits) of every record in a complete archive.

    Digest and size of a response are those of the payload as read; a payload
    that does not match the digest in its header is an error.
    """
    schema = "page long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    manifest = fs.read_small_text(spark, f"{folder}/{MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(f"{folder} holds no complete archive")
    files = [f"{folder}/{name}" for name in json.loads(manifest)["files"]]
    if not files:
        return spark.createDataFrame([], schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for member in members(content.as_py()):
                    head, _, block = member.partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    digest, length = fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(payload)
                    if fields["WARC-Type"] == "revisit":
                        payload, length = None, int(http.rpartition(b"Content-Length: ")[2])
                    elif digest_of(payload) != digest:
                        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
                    page, refers_to = (int(v) if (v := fields.get(k)) else None for k in ("Page-ID", "Refers-To-Page-ID"))
                    rows.append((page, fields["WARC-Target-URI"], fields["WARC-Type"], refers_to, digest, length, payload))
                    size += len(payload or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return spark.read.format("binaryFile").load(files).select("content").mapInArrow(parse, schema)
