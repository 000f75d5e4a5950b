"""Web archives: WARC records written by Spark, read back, and indexed in one global order.

Each archive file gives a run of captures sorted by URL key and time. The runs are cut at common key
ranges, and each range is merged by one task with a loser tree, so that the ranges in order hold the
capture history of every URL.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.common import join_counted, read
from campusflow.session import new_work_dir, written_table

INDEX = ("url_key string, captured string, page_id bigint, url string, record_type string, refers_to bigint, "
         "payload_bytes bigint, payload_digest string, file string, position bigint, length bigint")
_RECORD_END = "\r\n\r\n"
_HEX_32, _BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base 32: every 5 hex digits are 4 characters."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX_32, _BASE_32)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, captured: str = "2024-01-01T00:00:00Z",
                   file_records: int = 2000) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives of ``file_records`` at most.

    The page with the smallest id of those with equal payloads of at least ``min_bytes`` is a response
    record, the others revisit it and hold its HTTP header only. A null html is an empty payload, and a
    null url the page's record id. Pages are captured a second apart from ``captured`` on, in order of their ids,
    and in turns of a billion seconds, as dates have four digits for the year.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    size = F.octet_length(payload)
    pages = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload"), size.alias("bytes"),
                                                      base32_sha1(payload).alias("digest"))
    digests = written_table(pages.where(F.col("bytes") >= min_bytes).select("page_id", "digest"), "page-digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    again = (join_counted(digests, written_table(first, "repeated-pages"), ["digest"], "n")
             .where("page_id <> original").select("page_id", "original").distinct())
    again = written_table(again, "revisits")  # its size is then known, and pages need no shuffle where it is small
    name = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    time = F.date_format(F.timestamp_seconds(F.unix_timestamp(F.to_timestamp(F.lit(captured))) + F.pmod("page_id", F.lit(10**9))),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    url = F.regexp_replace(F.coalesce("url", F.concat(F.lit("urn:page:"), "page_id")), r"[\x00-\x20]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes",
                    F.lit("\r\n\r\n"))
    revisit = F.col("original").isNotNull()
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))), F.concat(F.lit("WARC-Date: "), time),
        F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: "), name(F.col("original")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    # A record ends with two line ends, which is what Spark's text files put after each row.
    (pages.join(again, "page_id", "left").select(F.concat(header, F.lit("\r\n\r\n"), block).alias("value"))
     .write.option("lineSep", _RECORD_END).option("maxRecordsPerFile", file_records).text(path))


def url_key(url: str) -> str:
    """The URL with its host's parts in reverse order, without scheme, port, fragment or a leading www."""
    match = re.match(r"(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::\d*)?([^#]*)", url)
    if not match:
        return url.lower()
    return ",".join(reversed(match[1].lower().split("."))) + ")" + (match[2] or "/").lower()


def parse_records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(position, length, header fields, block) of each record."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        stop = end + 4 + int(fields["Content-Length"])
        yield at, stop + len(_RECORD_END) - at, fields, content[end + 4:stop]
        at = stop + len(_RECORD_END)


def _entry(file: str, at: int, length: int, fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">")) if name in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"{file}: the payload at byte {at} is damaged")
    url = fields["WARC-Target-URI"]
    return (url_key(url), fields["WARC-Date"], page("WARC-Record-ID"), url, fields["WARC-Type"], page("WARC-Refers-To"),
            size, digest, file, at, length)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def _schema() -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in INDEX.split(", "))])


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """One index row per record, sorted within each archive file; payloads are checked against their digests."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                run = sorted(_entry(file.as_py(), *record) for record in parse_records(content.as_py()))
                yield from _batches(iter(run), _schema())

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(index, INDEX)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Every inner node keeps the loser of its match, so the next row costs one match per level.
    """
    k = len(runs)
    if not k:
        return
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    first = lambda a, b: heads[b] is None or heads[a] is not None and (heads[a], a) <= (heads[b], b)
    # Leaves k to 2k - 1 are the runs; each inner node takes the winners of its two children.
    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if first(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + k) // 2
        while node:
            if first(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def merged_index(runs: DataFrame) -> DataFrame:
    """The rows of all runs in order of URL key, time and page, over partitions that are in order too."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_file: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                by_file.setdefault(row[8], []).append(row)
        # The shuffle may deliver a run's rows in several pieces; sorting joined pieces takes linear time.
        order = lambda row: row[:3]
        keyed = [[(order(row), row) for row in sorted(run, key=order)] for run in by_file.values()]
        yield from _batches((row for _, row in merge_runs(keyed)), _schema())

    return runs.repartitionByRange("url_key", "captured", "page_id").mapInArrow(merge, INDEX)


def archive_index(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives, read those back, and return their merged index.

    Repeated rows give a record each; rows without a page_id give none.
    """
    path = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages, path, min_bytes)
    return merged_index(written_table(capture_runs(pages.sparkSession, path), "capture-runs"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The capture history of all pages, as read back from the archives."""
    return archive_index(read(spark, sf_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
