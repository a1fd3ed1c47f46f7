"""Web pages as WARC archives: writing with references to equal payloads, and reading segmented records.

Records are WARC/1.1. A page's record holds an HTTP response in chunked transfer coding; where it is longer than a
segment, continuation records carry the rest. A page whose payload an earlier page has becomes a revisit record.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.llm.broadcasting import sent_if_small
from dailyseries.session import computed_once, new_work_dir
from dailyseries.sources.tables import read_table

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
FIELDS = "record string, record_type string, refers_to string, segment int, total_length long, block binary"


def _field(name: str, value: Column) -> Column:
    """A header line; none if the value is null."""
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _record_id(page_id: Column, copy: Column, digest: Column, segment: Column | None = None) -> Column:
    """Rows may share a page_id, so the digest and a number among equal rows tell their records apart."""
    parts = [F.lit("<urn:page"), page_id, digest, copy, *([segment] if segment is not None else [])]
    return F.concat(F.array_join(F.array(*[p.cast("string") for p in parts]), ":"), F.lit(">"))


def _told_apart(pages: DataFrame, digests: DataFrame) -> DataFrame:
    """The pages with ``copy``, which counts rows equal in page_id and payload from 1. Only such rows are gathered."""
    repeated = digests.groupBy("page_id", "digest").count().filter("count > 1").drop("count")
    if repeated.isEmpty():
        return pages.withColumn("copy", F.lit(1))
    repeated = sent_if_small(computed_once(repeated))
    number = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    return (pages.join(repeated, ["page_id", "digest"], "left_anti").withColumn("copy", F.lit(1))
            .unionByName(pages.join(repeated, ["page_id", "digest"], "left_semi").withColumn("copy", number)))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, segment_bytes: int = 1 << 20, chunk_bytes: int = 1 << 16) -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) as gzipped WARC files in a new folder.

    Of rows with equal payloads of at least ``least_bytes``, one with the smallest page_id is a response and the others
    revisit it; rows that share a page_id each have a record. A null html is an empty payload; a null url leaves out the
    target. Rows without page_id are left out. Spark's text writer stores the records, so only finished tasks leave files.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).filter("page_id IS NOT NULL").withColumn("digest", F.sha2("payload", 256))
    digests = computed_once(pages.select("page_id", F.octet_length("payload").alias("bytes"), "digest"))
    first = digests.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    first = sent_if_small(computed_once(first.drop("pages")))

    starts = F.sequence(F.lit(0), F.greatest(F.floor((F.octet_length("payload") - 1) / chunk_bytes).cast("int"), F.lit(0)))
    chunk = lambda i: F.substring(F.col("payload"), i * chunk_bytes + 1, F.lit(chunk_bytes))
    # Pieces are joined as hexadecimal text, as text functions would take bytes for characters.
    framed = lambda i: F.concat(F.lower(F.hex(F.octet_length(chunk(i)))).cast("binary"), F.lit(b"\r\n"), chunk(i), F.lit(b"\r\n"))
    body = F.unhex(F.array_join(F.transform(starts, lambda i: F.when(F.octet_length(chunk(i)) == 0, "").otherwise(F.hex(framed(i)))), ""))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit(HTTP_HEAD.encode())).otherwise(F.concat(F.lit(HTTP_HEAD.encode()), body, F.lit(b"0\r\n\r\n")))
    refers_to = F.when((F.col("page_id") != F.col("refers_to")) | (F.col("copy") > 1), F.col("refers_to"))
    whole = _told_apart(pages, digests).join(first, "digest", "left").withColumn("refers_to", refers_to).select(
        "page_id", "copy", "refers_to", F.regexp_replace("url", r"\s", "%20").alias("url"), "digest", block.alias("block"))
    own = (F.col("page_id"), F.col("copy"), F.col("digest"))
    size, number = F.octet_length("block"), F.col("segment")
    last = F.floor((size - 1) / segment_bytes).cast("int") + 1
    segments = whole.withColumns({"last": last, "total": size}).withColumn("segment", F.explode(F.sequence(F.lit(1), "last")))
    part = F.substring(F.col("block"), (number - 1) * segment_bytes + 1, F.lit(segment_bytes))
    several, later = F.col("last") > 1, number > 1
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(later, "continuation").when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.when(later, _record_id(*own, number)).otherwise(_record_id(*own))),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        F.when(~later, _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest"))),
        F.when(revisit, _field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.when(revisit, _field("WARC-Refers-To", _record_id(F.col("refers_to"), F.lit(1), F.col("digest")))),
        F.when(several, _field("WARC-Segment-Number", number)),
        F.when(later, _field("WARC-Segment-Origin-ID", _record_id(*own))),
        F.when(later & (number == F.col("last")), _field("WARC-Segment-Total-Length", F.col("total"))),
        F.when(~later, F.lit("Content-Type: application/http;msgtype=response")),
        _field("Content-Length", F.octet_length(part)), F.lit("\r\n"))
    (segments.select(F.concat(head.cast("binary"), part).cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """The header fields, by lower-case name, and the block of each record of a WARC file."""
    at, view = 0, memoryview(content)
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        fields = {name.lower(): value for name, value in fields.items()}
        begin = end + 4
        at = begin + int(fields["content-length"])
        yield fields, view[begin:at]
        at += 4


def http_payload(response: bytes) -> bytes:
    """The payload of an HTTP response, taken out of its chunks if it is sent in chunks."""
    head, _, body = response.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while at < len(body):
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            break
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(out)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of a folder of WARC files: record, page_id, record_type, refers_to, refers_to_record and payload (null for revisits).

    The segments of a record are gathered by the identifier of their origin and put in order of their numbers;
    a record whose segments do not have the length that its last one states fails the job.
    """
    def records(segmented: bool):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for content in (x.as_py() for batch in batches for x in batch.column(0)):
                rows, held = [], 0
                for fields, block in parse_records(zlib.decompress(content, 31) if content else b""):
                    number = fields.get("warc-segment-number")
                    if (number is not None) != segmented:
                        continue
                    revisit = fields["warc-type"] == "revisit"
                    value = bytes(block) if segmented else None if revisit else http_payload(bytes(block))
                    total = fields.get("warc-segment-total-length")
                    rows.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]), "revisit" if revisit else "response",
                                 fields.get("warc-refers-to"), number and int(number), total and int(total), value))
                    held += len(block)
                    if held > 1 << 24:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

        return read

    def reassemble(segments: pa.Table) -> pa.Table:
        rows = sorted(segments.to_pylist(), key=lambda r: r["segment"])
        whole = b"".join({r["segment"]: r["block"] for r in rows}.values())
        if len(whole) != rows[-1]["total_length"]:
            raise ValueError(f"the segments of {rows[0]['record']} have {len(whole)} bytes, not {rows[-1]['total_length']}")
        return pa.table(_batch([(rows[0]["record"], "response", None, None, None, http_payload(whole))]))

    files = spark.read.format("binaryFile").load(folder).select("content")
    single = files.mapInArrow(records(False), FIELDS)
    joined = files.mapInArrow(records(True), FIELDS).groupBy("record").applyInArrow(reassemble, FIELDS)
    return single.union(joined).select("record", page_of("record").alias("page_id"), "record_type", page_of("refers_to").alias("refers_to"),
                                       F.col("refers_to").alias("refers_to_record"), F.col("block").alias("payload"))


def page_of(record: str) -> Column:
    """The page_id that a record identifier names."""
    return F.split_part(record, F.lit(":"), F.lit(3)).cast("long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"record": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "segment": pa.int32(), "total_length": pa.int64(), "block": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ``pages`` table of a folder as WARC files and lists what they hold, read back.

    Length and digest are those of the full payload; a revisit has them from the response it refers to.
    """
    archives = new_work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages", ["page_id", "url", "html"]), archives, segment_bytes=1 << 15)
    read = computed_once(read_archives(spark, archives).select(
        "record", "page_id", "record_type", "refers_to", "refers_to_record", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")))
    responses, revisits = read.filter("record_type = 'response'"), read.filter("record_type = 'revisit'").drop("payload_bytes", "payload_digest", "record")
    # Many pages may revisit one, so only the responses in question are joined, by all tasks where their number allows.
    named = revisits.select(F.col("refers_to_record").alias("record")).distinct()
    payloads = sent_if_small(computed_once(responses.join(named, "record").select(F.col("record").alias("refers_to_record"), "payload_bytes", "payload_digest")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(*columns).union(revisits.join(payloads, "refers_to_record").select(*columns))
