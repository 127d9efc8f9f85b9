"""Web archives without repeated payloads: writing, reading and resolving revisit records."""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strikeline.llm.tables import TEXT_BYTES, read_table
from strikeline.sinks import work_root

#: Shorter payloads are always stored.
LEAST_BYTES = 0
#: Records in an archive file; readers hold one file at a time.
FILE_RECORDS = 2000
END = "\r\n"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a text in UTF-8, in the base32 letters that archives use."""
    digest = F.sha1(text.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]  # 20 bits, 4 letters
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame) -> DataFrame:
    """Mark repeated payloads: adds payload_bytes, payload_digest and refers_to.

    Of pages with equal payloads the one with the largest page_id keeps it;
    refers_to names it for the others. Only headers are shuffled by digest.
    """
    payload = F.coalesce("html", F.lit(""))
    headed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    headed = headed.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": sha1_base32(F.col("payload"))})
    same = headed.where(f"payload_bytes >= {LEAST_BYTES}").groupBy("payload_digest")
    same = same.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return headed.join(same, "payload_digest", "left").withColumn("refers_to", refers).drop("original")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one record per page to gzipped WARC 1.1 files in the folder `path`.

    Spark's text writer places the records, so any file system serves, and a
    task that is tried again leaves no doubles. A repeated payload becomes a
    revisit record with fresh headers and an empty block.
    """
    marked = with_revisits(pages)
    revisit = F.col("refers_to").isNotNull()

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(END))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", now),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\p{Cntrl} ]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(
            revisit,
            F.concat(
                line("WARC-Refers-To", name("refers_to")),
                F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}"),
            ),
        ).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit(END),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    writer = marked.select(record.alias("value")).write.option("lineSep", END * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_archive(file: io.BufferedIOBase) -> Iterator[tuple]:
    """Records of an archive file, in the order of RECORD; a revisit has no payload."""

    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record was expected, not {version[:80]!r}")
        headers = {}
        while (line := file.readline().decode().rstrip("\r\n")):
            key, _, value = line.partition(": ")
            headers[key.lower()] = value
        payload = file.read(int(headers["content-length"]))
        file.readline(), file.readline()
        kind = headers["warc-type"]
        yield (
            page(headers["warc-record-id"]),
            headers.get("warc-target-uri"),
            kind,
            page(headers.get("warc-refers-to")),
            headers["warc-payload-digest"].removeprefix("sha1:"),
            payload if kind == "response" else None,
        )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds.values())], names=list(kinds))

    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for row in parse_archive(gzip.open(io.BytesIO(content.as_buffer()))):
                rows.append(row)
                size += len(row[-1] or b"")
                if size > TEXT_BYTES:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records in a folder of gzipped archive files; columns as in RECORD."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Sizes and digests of every record's full payload, those of revisits taken from the responses they refer to.

    Returns page_id, payload_bytes, payload_digest (computed from the payload,
    not read from the header), record_type and refers_to. A revisit whose
    response is missing has null for both.
    """
    # Written bytes of responses are valid UTF-8, as they came from texts.
    own = records.select(
        "page_id", "record_type", "refers_to", F.col("payload_digest").alias("stated"),
        F.octet_length("payload").cast("long").alias("own_bytes"), sha1_base32(F.col("payload")).alias("own_digest"),
    )
    found = own.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), F.col("own_digest").alias("stated"))
    found = found.agg(F.max("own_bytes").alias("full_bytes"))
    return own.join(found, ["refers_to", "stated"], "left").select(
        "page_id",
        F.coalesce("own_bytes", "full_bytes").alias("payload_bytes"),
        F.coalesce("own_digest", F.when(F.col("full_bytes").isNotNull(), F.col("stated"))).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    path = f"{work_root(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, source_dir, "pages"), path)
    return resolve_revisits(read_archive(spark, path))
