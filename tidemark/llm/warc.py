"""WARC archives without repeated payloads.

Headers are grouped by payload digest to find each payload's original. Records
with the same payload are written as revisits: fresh headers that name the
original, and no payload. Reading joins revisits back to their originals.

Spark's text writer and reader do the file access, so archives can lie in any
store that Spark reaches: the blank lines that end a record serve as line
separator. Files are gzipped as a whole; the reader also takes archives that
have a gzip member for each record.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.text import read
from tidemark.session import work_dir

RECORD_END = "\r\n\r\n"
READ = "record_id string, target_uri string, record_type string, refers_to string, payload_digest string, payload binary"


@F.pandas_udf(StringType())
def base32(digests: pd.Series) -> pd.Series:
    """Hexadecimal SHA-1 digests in the base32 form that WARC headers use."""
    return digests.map(lambda d: base64.b32encode(bytes.fromhex(d)).decode())


def resolve_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest``, ``record_type`` and ``refers_to`` to ``records`` (id, payload).

    Of records with equal payloads of at least ``least_bytes``, the one with the
    largest id is the response and the others are revisits that refer to it.
    Smaller payloads are all responses. A NULL payload is an empty one. Rows
    that repeat both id and payload are one capture and share their type; rows
    with a NULL id give way to any other. Only ids and digests are brought
    together by digest; payloads are joined by id, so that a page which is
    everywhere doesn't fill a task.
    """
    records = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("_sha1", F.sha1("payload"))
    headers = records.where(F.octet_length("payload") >= least_bytes).select("id", "_sha1").distinct()
    originals = headers.groupBy("_sha1").agg(F.max("id").alias("_original"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    revisits = headers.join(originals, "_sha1").where(~F.col("id").eqNullSafe(F.col("_original")))
    revisits = revisits.select(F.col("id").alias("_id"), F.col("_sha1").alias("_same"), "_original")
    return (
        records.join(revisits, F.col("id").eqNullSafe(F.col("_id")) & (F.col("_sha1") == F.col("_same")), "left")
        .withColumn("payload_digest", base32("_sha1"))
        .withColumn("record_type", F.when(F.col("_original").isNotNull(), "revisit").otherwise("response"))
        .withColumn("refers_to", F.col("_original"))
        .drop("_sha1", "_id", "_same", "_original")
    )


def _record(date: str) -> Column:
    """Header lines, a blank line and the payload, which revisits leave out."""
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    clean = lambda c: F.regexp_replace(c, r"[\r\n]+", " ")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), clean(F.col("target_uri"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    ]
    head = F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END)).cast("binary")
    return F.concat(head, body).cast("string")


def write_archive(records: DataFrame, path: str) -> None:
    """Write resolved ``records`` (id, target_uri and what ``resolve_revisits`` adds) as gzipped WARC files.

    Payloads may be any bytes. ``path`` must not exist yet.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records.select(_record(date).alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put the pieces between separators together again, as long as each record says."""
    end = RECORD_END.encode()
    head: dict[str, str] | None = None
    parts: list[bytes] = []
    missing = 0
    for batch in batches:
        out = []
        for piece in batch["value"]:
            if head is None:
                lines = piece.lstrip(b"\r\n").decode("utf-8", "replace").split("\r\n")
                if not lines[0].startswith("WARC/"):
                    continue
                head = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
                missing, parts = int(head.get("content-length", 0)), []
                if missing:
                    continue
            else:
                parts.append(piece[:missing])
                missing -= len(parts[-1])
                if missing:
                    parts.append(end[:missing])
                    missing -= len(parts[-1])
                    if missing:
                        continue
            bare = lambda name: head[name].strip("<>").removeprefix("urn:page:") if name in head else None
            out.append(
                (bare("warc-record-id"), head.get("warc-target-uri"), head.get("warc-type"), bare("warc-refers-to"),
                 head.get("warc-payload-digest", "").removeprefix("sha1:") or None, b"".join(parts))
            )
            head = None
        yield pd.DataFrame(out, columns=[c.split()[0] for c in READ.split(", ")])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of gzipped WARC files, as written; a task holds one record at a time."""
    pieces = spark.read.option("lineSep", RECORD_END).text(path)
    return pieces.select(F.col("value").cast("binary").alias("value")).mapInPandas(_parse, READ)


@F.pandas_udf(StringType())
def payload_digest(payloads: pd.Series) -> pd.Series:
    """Base32 SHA-1 of payloads."""
    return payloads.map(lambda p: base64.b32encode(hashlib.sha1(p).digest()).decode())


def join_originals(records: DataFrame) -> DataFrame:
    """Add ``payload_bytes`` to records read back; a revisit gets its original's, found by digest."""
    own = F.octet_length("payload").cast("long")
    revisit = F.col("record_type") == "revisit"
    records = records.withColumn("payload_digest", F.when(revisit, F.col("payload_digest")).otherwise(payload_digest("payload")))
    records = records.withColumn("_own", own).drop("payload")
    originals = records.where(~revisit).groupBy("payload_digest").agg(F.max("_own").alias("_original"))
    joined = records.join(originals, "payload_digest", "left")
    return joined.withColumn("payload_bytes", F.when(revisit, F.col("_original")).otherwise(F.col("_own"))).drop("_own", "_original")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages without repeated payloads, and list the records read back."""
    pages = read(spark, root, "pages")
    records = pages.select(F.col("page_id").alias("id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload"))
    path = f"{work_dir(spark, 'archived_pages')}/warc"
    write_archive(resolve_revisits(records), path)
    return join_originals(read_archive(spark, path)).select(
        F.expr("nullif(record_id, '')").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
