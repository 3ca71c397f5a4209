"""Write pages to WARC 1.1 archives and read them back, in pieces of bounded size.

An archive is a table of (record, segment) rows.  A payload longer than one
piece becomes several records by the format's own rules: the first segment,
then ``continuation`` records that name it.  Reading hands the segments of a
record to one task in order and carries a running digest from one to the next,
so no step holds a whole large payload again.  Of equal payloads the page with
the smallest id keeps the text; the others are ``revisit`` records.

Both directions go through Spark's text source, so archives can lie in any
store that Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_dir

VERSION = "WARC/1.1\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_plan(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """What each page becomes: (page_id, digest, refers_to).

    ``refers_to`` is the smallest page_id with the same payload, for the other
    pages whose payload has ``least_bytes`` or more; else null.
    """
    payload = F.coalesce("html", F.lit(""))
    heads = pages.where("page_id is not null").select(
        "page_id", F.sha2(payload, 256).alias("digest"), (F.octet_length(payload) >= least_bytes).alias("long_enough")
    )
    first = heads.where("long_enough").groupBy("digest").agg(F.min("page_id").alias("first"))
    # pages that refer to themselves or are too short refer to none
    later = F.when(F.col("long_enough") & (F.col("first") != F.col("page_id")), F.col("first"))
    return heads.join(first, "digest", "left").select("page_id", "digest", later.alias("refers_to"))


def _pieces(payload: str, size: int) -> Iterator[str]:
    """Cut a payload so that no piece is longer than ``size`` or holds the line that begins a record.

    A piece doesn't end in that line's words either, as a line end follows it in the archive.
    """
    start = 0
    while True:
        end = min(start + size, len(payload))
        mark = payload.find(VERSION, start, end + len(VERSION))
        if mark >= 0:
            end = min(end, mark + 2)
        if payload.endswith(VERSION.strip(), start, end):
            end -= 1
        yield payload[start:end]
        if end >= len(payload):
            return
        start = end


def _record(kind: str, name: str, block: str, *fields: str) -> str:
    data = block.encode()
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>", "WARC-Date: 1970-01-01T00:00:00Z", *fields]
    digest = f"WARC-Block-Digest: sha256:{sha256(data).hexdigest()}"
    return VERSION + "\r\n".join([*head, digest, f"Content-Length: {len(data)}"]) + "\r\n\r\n" + block


def page_records(page_id: int, url: str | None, html: str | None, digest: str, refers_to: int | None, size: int) -> Iterator[str]:
    """The records of one page, without the two empty lines that end each."""
    target = "".join((url or "").split()) or f"urn:page:{page_id}"
    if target.endswith(VERSION.strip()):  # with the line end after it, it would begin a record
        target = target[:-1] + f"%{ord(target[-1]):02X}"
    fields = [f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        yield _record("revisit", str(page_id), _HTTP, *fields, f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>")
        return
    total = len(_HTTP)
    pieces = _pieces(html or "", size)
    piece, after = next(pieces), next(pieces, None)
    yield _record("response", str(page_id), _HTTP + piece, *fields, *["WARC-Segment-Number: 1"] * (after is not None))
    number = 1
    while after is not None:
        number, total = number + 1, total + len(piece.encode())
        piece, after = after, next(pieces, None)
        own = [f"WARC-Segment-Origin-ID: <urn:page:{page_id}>", f"WARC-Segment-Number: {number}"]
        if after is None:
            own.append(f"WARC-Segment-Total-Length: {total + len(piece.encode())}")
        yield _record("continuation", f"{page_id}:{number}", piece, *own)


def write_archives(pages: DataFrame, path: str, piece_chars: int = 32_768, least_bytes: int = 100) -> None:
    """Write one record per page, more for long ones, as gzipped WARC files in the new folder ``path``.

    ``pages`` needs page_id, url and html; a null html is an empty payload.
    Rows without a page_id can't be named and are left out; of rows that repeat
    one, one is written.
    """
    # the row with the smallest digest is written, so one plan per page_id is enough, and the texts move only once
    plan = record_plan(pages, least_bytes).groupBy("page_id").agg(F.min(F.struct("digest", "refers_to")).alias("plan"))
    once = F.row_number().over(Window.partitionBy("page_id").orderBy("digest"))
    payloads = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"))
    written = payloads.join(plan, "page_id").withColumn("_nr", once).where("_nr = 1")
    rows = written.select("page_id", "url", "html", "digest", "plan.refers_to")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "html", "digest", "refers_to"]
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                for record in page_records(*(batch[n][i].as_py() for n in names), piece_chars):
                    held.append(record)
                    size += len(record)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], names=["value"])
                        held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], names=["value"])

    out = rows.mapInArrow(records, "value string")
    out.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _field(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?m)^{name}: ?(.*?)\r?$", 1), F.lit(""))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, type, segment, refers_to and payload (a segment's part of it)."""
    # no record holds the version line anywhere but at its start
    lines = spark.read.option("lineSep", VERSION).text(path).where("value != ''")
    head = F.substring_index("value", "\r\n\r\n", 1)
    rows = lines.select(
        head.alias("head"), F.expr("substring(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + 5)").alias("block")
    )
    own, origin = _field(F.col("head"), "WARC-Record-ID"), _field(F.col("head"), "WARC-Segment-Origin-ID")
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)", 1).cast("long")
    block = F.expr("substring(block, 1, length(block) - 4)")  # two empty lines end a record
    first = origin.isNull()
    return rows.select(
        number(F.coalesce(origin, own)).alias("page_id"),
        _field(F.col("head"), "WARC-Type").alias("type"),
        _field(F.col("head"), "WARC-Segment-Number").cast("int").alias("segment"),
        F.when(_field(F.col("head"), "WARC-Type") == "revisit", number(_field(F.col("head"), "WARC-Refers-To"))).alias("refers_to"),
        F.when(first, F.expr(f"substring(block, {len(_HTTP) + 1}, length(block) - {len(_HTTP) + 4})")).otherwise(block).alias("payload"),
    )


def _joined_digests(segments: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest) of segmented records, from one running digest each."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, size, digest = None, 0, sha256()
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                own, data = batch["page_id"][i].as_py(), batch["payload"][i].as_py().encode()
                if own != page:
                    if page is not None:
                        done.append((page, size, digest.hexdigest()))
                    page, size, digest = own, 0, sha256()
                digest.update(data)
                size += len(data)
            yield _rows(done)
        if page is not None:
            yield _rows([(page, size, digest.hexdigest())])

    def _rows(done: list) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in done], kind) for i, kind in enumerate(kinds)], names=["page_id", "payload_bytes", "payload_digest"]
        )

    ordered = segments.select("page_id", "segment", "payload").repartition("page_id").sortWithinPartitions("page_id", "segment")
    return ordered.mapInArrow(digests, "page_id long, payload_bytes long, payload_digest string")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Sizes and digests are those of the payloads as read; a revisit has those of
    the page it refers to.
    """
    records = read_records(spark, path)
    whole = records.where("type = 'response' and segment is null").select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    checkpoint_dir(spark)  # checkpoint() needs the shared folder to be set
    responses = whole.unionByName(_joined_digests(records.where("segment is not null"))).checkpoint()
    revisits = records.where("type = 'revisit'").select("page_id", "refers_to")
    referred = responses.withColumnRenamed("page_id", "refers_to")
    named = lambda kind: F.lit(kind).alias("record_type")
    columns = ["page_id", "payload_bytes", "payload_digest"]
    return responses.select(*columns, named("response"), F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.join(referred, "refers_to").select(*columns, named("revisit"), "refers_to")
    )
