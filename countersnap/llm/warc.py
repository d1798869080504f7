"""Write pages as WARC archives and read archives back, trusting no magic string.

Reading: tasks cut the archives at every blank line followed by the WARC version string.
That string may also stand inside a payload, so each cut is only a candidate record; its
``Content-Length`` says where its successor must begin. Starting from the first record of each
file, pointer jumping marks the candidates that the chain of successors reaches. The others
belong to the payload of the record before them, which is put together again.

Writing: of the records with equal payloads of at least ``SMALLEST`` bytes, that with the
smallest id carries the payload as a response; the others are revisit records naming it. Rows
that repeat the smallest id are all responses. A null payload counts as empty, a null URL is
left out, a null id is written as such. An empty table gives an empty archive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countersnap.llm.common import running_totals, table, written
from countersnap.session import run_folder

SMALLEST = 100
RECORDS_PER_FILE = 10_000
END = "\r\n\r\n"
# What stands between two records, up to the minor version number.
CUT = END + "WARC/1."
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CANDIDATE = (
    "file string, part long, nth long, size long, reach long, kind string, page string, "
    "refers string, url string, payload_bytes long, payload_digest string, whole boolean, raw binary"
)


def write_archives(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    crawled_at: str = "1970-01-01T00:00:00Z", compression: str = "gzip",
) -> None:
    """Write one record per row under ``path``, a new folder on storage all executors share."""
    rows = pages.select(
        F.col(page_id).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")
    ).withColumns(
        {"bytes": F.octet_length("html"), "digest": F.sha2(F.col("html").cast("binary"), 256)}
    )
    first = (
        rows.where(F.col("bytes") >= SMALLEST)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.min("page").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    rows = rows.join(first, rows["digest"] == first["same"], "left")
    again = F.coalesce(F.col("first") < F.col("page"), F.col("page").isNull() & F.col("first").isNotNull())
    rows = rows.withColumn("again", again)
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("null")), F.lit(">"))
    http = F.lit(HTTP + END)
    block = F.when(F.col("again"), http).otherwise(F.concat(http, "html"))
    fields = {
        "WARC-Type": F.when(F.col("again"), "revisit").otherwise("response"),
        "WARC-Record-ID": urn(F.col("page")),
        "WARC-Date": F.lit(crawled_at),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(F.col("again"), PROFILE),
        "WARC-Refers-To": F.when(F.col("again"), urn(F.col("first"))),
        "X-Payload-Length": F.col("bytes").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    # The writer ends each row with the second half of the blank line after a record.
    rows.select(F.concat(head, F.lit(END), block, F.lit("\r\n")).alias("value")).write.option(
        "lineSep", "\r\n"
    ).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression=compression)


def _candidates(keep: bool):
    """Read the header of each piece. The raw bytes are kept only where a record is not whole
    or may lie inside the span that an earlier one claims, unless ``keep`` asks for all. In a file
    that is read in splits, a record of an earlier split may claim any piece."""
    end = END.encode()

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, nth, at, claimed = None, 0, 0, 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if place != (row["file"], row["part"]):
                    place, nth, at, claimed = (row["file"], row["part"]), 0, 0, 0
                piece = row["value"]
                if nth == 0 and piece.startswith(b"WARC/1."):
                    piece = piece[7:]
                    at = 7
                head = piece.find(end)
                fields = {
                    k.strip().lower(): v.strip()
                    for k, _, v in (line.partition(":") for line in piece[:head].decode("utf-8", "replace").split("\r\n")[1:])
                } if head >= 0 else {}
                length = fields.get("content-length", "")
                reach, payload, whole = None, b"", False
                if length.isdigit():
                    stop = head + 4 + int(length)
                    reach = stop + len(CUT)
                    whole = piece[stop:] in (b"", end) and len(piece) >= stop
                    body = piece[head + 4 : stop]
                    payload = body[body.find(end) + 4 :] if fields.get("content-type", "").startswith("application/http") else body
                known = fields.get("warc-type") == "revisit"
                out.append({
                    "file": row["file"], "part": row["part"], "nth": nth, "size": len(row["value"]) + len(CUT),
                    "reach": reach, "kind": fields.get("warc-type"),
                    "page": fields.get("warc-record-id"), "refers": fields.get("warc-refers-to"),
                    "url": fields.get("warc-target-uri"),
                    "payload_bytes": int(fields.get("x-payload-length", "0")) if known else len(payload),
                    "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") if known
                    else hashlib.sha256(payload).hexdigest() if whole else None,
                    "whole": whole, "raw": piece if keep or row["split"] or not whole or at < claimed else None,
                })
                claimed = max(claimed, at + (reach or 0))
                at += len(piece) + len(CUT)
                nth += 1
            yield pa.RecordBatch.from_pylist(out, schema=_SCHEMA)

    return parse


_SCHEMA = pa.schema([
    ("file", pa.string()), ("part", pa.int64()), ("nth", pa.int64()), ("size", pa.int64()),
    ("reach", pa.int64()), ("kind", pa.string()), ("page", pa.string()), ("refers", pa.string()),
    ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("whole", pa.bool_()), ("raw", pa.binary()),
])


def _reached(runs: DataFrame) -> DataFrame:
    """Runs (file, run, start, next) that the chain from each file's first run reaches.

    Every round doubles the distance of the pointers and adds what the reached runs point to.
    """
    first = Window.partitionBy("file")
    now = written(
        runs.select("file", "start", "next", (F.col("start") == F.min("start").over(first)).alias("reached")),
        "warc-chain",
    )
    count = now.where("reached").count()
    while True:
        far = now.select("file", F.col("start").alias("next"), F.col("next").alias("far"))
        ahead = now.where("reached").select("file", F.col("next").alias("start"), F.lit(True).alias("hit")).distinct()
        now = written(
            now.join(far, ["file", "next"], "left").join(ahead, ["file", "start"], "left")
            .select("file", "start", F.col("far").alias("next"), (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")),
            "warc-chain",
        )
        before, count = count, now.where("reached").count()
        if count == before:
            return now.where("reached").select("file", "start")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The true records of all archives under ``path``.

    Columns: file, offset (of the record's version number), kind, page, refers, url,
    payload_bytes, payload_digest (SHA-256) and, with ``payloads``, the record's bytes after
    its version string as ``raw``. Uncompressed archives are read in splits.
    """
    pieces = spark.read.option("lineSep", CUT).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias("split"),
        F.col("value").cast("binary").alias("value"),
    )
    found = written(pieces.mapInArrow(_candidates(payloads), CANDIDATE), "warc-records")
    found = running_totals(found, "file", "part", [F.col("nth")], {"offset": "size"})
    found = found.withColumn("next", F.col("offset") + F.col("reach") + F.when(F.col("offset") == 0, 7).otherwise(0))

    in_file = Window.partitionBy("file").orderBy("offset")
    chain = found.withColumn("adjacent", F.lead("offset").over(in_file))
    jumps = chain.where("next != adjacent").select("file", F.col("next").alias("offset"), F.lit(True).alias("aim")).distinct()
    chain = chain.join(jumps, ["file", "offset"], "left")
    starts = F.col("aim").isNotNull() | ~F.lag("next").over(in_file).eqNullSafe(F.col("offset"))
    chain = chain.withColumn("run", F.sum(starts.cast("int")).over(in_file))
    runs = chain.groupBy("file", "run").agg(
        F.min("offset").alias("start"), F.max_by("next", "offset").alias("next")
    )
    reached = _reached(runs).join(runs.select("file", "run", "start"), ["file", "start"]).select("file", "run", F.lit(True).alias("kept"))
    marked = chain.join(reached, ["file", "run"], "left")
    owner = F.last(F.when(F.col("kept"), F.col("offset")), ignorenulls=True).over(in_file)
    marked = marked.withColumn("owner", owner)

    split = (
        marked.where("raw is not null").groupBy("file", "owner")
        .agg(F.array_sort(F.collect_list(F.struct("offset", "raw"))).alias("parts"))
        .where(F.size("parts") > 1)
        .select("file", F.col("owner").alias("offset"), "parts")
    )
    joined = split.mapInArrow(_join_parts, "file string, offset long, full binary, n long, digest string")
    records = marked.where("kept").drop("owner").join(joined, ["file", "offset"], "left")
    columns = [
        "file", "offset", "kind", "page", "refers", "url",
        F.when(F.col("kind") == "revisit", F.col("payload_bytes")).otherwise(F.coalesce("n", "payload_bytes")).alias("payload_bytes"),
        F.coalesce("payload_digest", "digest").alias("payload_digest"),
    ]
    return records.select(*columns, *([F.coalesce("full", "raw").alias("raw")] if payloads else []))


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payloads of records that contain the version string, from their pieces."""
    end = END.encode()
    for batch in batches:
        for row in batch.to_pylist():
            full = CUT.encode().join(p["raw"] for p in row["parts"])
            head = full.find(end)
            fields = full[:head].lower()
            length = int(fields.partition(b"\r\ncontent-length:")[2].partition(b"\r\n")[0] or 0)
            full = full[: head + 4 + length]
            body = full[head + 4 :]
            http = b"\r\ncontent-type: application/http" in fields
            payload = body[body.find(end) + 4 :] if http else body
            yield pa.RecordBatch.from_pylist([{
                "file": row["file"], "offset": row["offset"], "full": full, "n": len(payload),
                "digest": hashlib.sha256(payload).hexdigest(),
            }])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and report, from the archives, each page's record."""
    path = run_folder(spark, "warc")
    write_archives(table(spark, folder, "pages"), path)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '<urn:page:(.*)>', 1) as long)")
    return read_archives(spark, path, payloads=False).select(
        number("page").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("kind").alias("record_type"),
        F.when(F.col("kind") == "revisit", number("refers")).alias("refers_to"),
    )
