"""WARC archives of web pages, and one globally ordered index of their captures.

Pages are written as WARC 1.1 records. Of pages with equal content one record
carries it, and the others are revisits that refer to it. Each archive file has a
sorted run of index lines; the runs are merged by URL key and time with a loser
tree, in ranges, so that the history of a URL is in order across all archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hyetos.sources.tables import ship_package, stored

FILE_BYTES = 16_000_000
RECORD_URN = "urn:page:"
CAPTURE = "url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, archive string, position long"
RUN_ORDER = ("url_key", "captured_at", "page_id", "position")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a string in base 32 (RFC 4648), built from 20-bit groups of its hex form."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data.cast("binary")), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _records(pages: DataFrame, least_bytes: int, first_capture: str) -> DataFrame:
    """One WARC record per page as text, without its last line feed."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20]", "").alias("url"), payload.alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    # Ids and digests alone are grouped; the content moves once, to its archive file.
    ids = stored(pages.sparkSession, pages.select("page_id", "digest", "bytes"), "digests")
    n_files = 1 + int((ids.agg(F.sum("bytes")).first()[0] or 0) // FILE_BYTES)
    same = ids.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("response"))
    refers = ids.select("page_id", "digest").distinct().join(same, "digest").where(~F.col("page_id").eqNullSafe(F.col("response")) & F.col("response").isNotNull())
    key = F.coalesce("page_id", F.lit(-(2**63)))
    rows = pages.withColumn("key", key).repartition(n_files, "key", "digest").join(
        refers.select(key.alias("key"), "digest", "response").repartition(n_files, "key", "digest"), ["key", "digest"], "left"
    )
    revisit = F.col("response").isNotNull()
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    seconds = F.to_timestamp(F.lit(first_capture)) + F.make_interval(secs=F.coalesce(F.col("page_id"), F.lit(0)) % 10**9)
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_URN}"), name, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), F.date_format(seconds, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("bytes").cast("string")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_URN}"), F.col("response").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return rows.select(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r")).alias("value"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, first_capture: str = "2024-01-01 00:00:00") -> None:
    """Write a record per row of ``pages`` to gzip-compressed WARC files of about 16 MB of content.

    ``pages`` has page_id, url and html; further columns are ignored. A null html is
    an empty payload. Of records with equal payloads of ``least_bytes`` or more, the one with the
    largest page_id is the response, and the others revisit it. Rows that repeat an id and its
    payload are written each, alike. Capture times count seconds from ``first_capture`` by page_id.
    """
    _records(pages, least_bytes, first_capture).write.option("compression", "gzip").option("lineSep", "\n").text(path)


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and content block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
        size = int(fields["Content-Length"])
        yield at, fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def url_key(url: str) -> str:
    """The URL in an order that keeps hosts and their parts together: reversed host, then path."""
    rest = url.lower().partition("://")[2] or url.lower()
    host, slash, path = rest.partition("/")
    host = host.rpartition("@")[2].partition(":")[0].removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + slash + path.partition("#")[0]


def _page(urn: str) -> int | None:
    name = urn.strip("<>").removeprefix(RECORD_URN)
    return int(name) if name not in ("", "none") else None


def write_runs(spark: SparkSession, archives: str, path: str) -> None:
    """Read every archive back and write its captures as a sorted run.

    Each payload is hashed as read; one that does not match its record's digest or length is an error.
    """
    ship_package(spark)
    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in CAPTURE.split(", ")])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                archive, rows = name.as_py().rpartition("/")[2], []
                for at, f, block in parse_records(gzip.decompress(content.as_buffer())):
                    payload = block.partition(b"\r\n\r\n")[2]
                    size = int(f["X-Payload-Length"])
                    digest = f["WARC-Payload-Digest"].removeprefix("sha1:")
                    if f["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"{archive}: the record at byte {at} is damaged")
                    rows.append((
                        url_key(f["WARC-Target-URI"]), f["WARC-Date"], _page(f["WARC-Record-ID"]), f["WARC-Target-URI"], f["WARC-Type"],
                        size, digest, _page(f.get("WARC-Refers-To", "")), archive, at,
                    ))
                rows.sort(key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2], r[9]))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema) if rows else pa.record_batch([pa.array([], t) for t in schema.types], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archives).select("path", "content")
    files.mapInArrow(index, CAPTURE).write.parquet(path)


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each item that leaves."""
    done = object()
    sources = [iter(r) for r in runs]
    heads = [next(s, done) for s in sources]
    k = len(heads)

    def first(a: int, b: int) -> bool:
        if heads[a] is done or heads[b] is done:
            return heads[b] is done
        return (heads[a], a) < (heads[b], b)

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if first(a, b) else (b, a)
    champion = winners[1] if k > 1 else 0
    while k and heads[champion] is not done:
        yield heads[champion]
        heads[champion] = next(sources[champion], done)
        node = (champion + k) // 2
        while node:
            if first(losers[node], champion):
                losers[node], champion = champion, losers[node]
            node //= 2


def capture_history(spark: SparkSession, runs_path: str) -> DataFrame:
    """All captures of the runs, ordered by URL key and time within and across partitions.

    Ranges of the order are dealt to tasks; a task gets its slice of every run, one
    after the other, and merges them. Many captures of one URL spread over ranges by time.
    """
    ship_package(spark)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        keys = list(zip(*(table[c].to_pylist() for c in ("archive", *RUN_ORDER))))
        runs: list[list[tuple]] = []
        for row, (archive, key, time, page, position) in enumerate(keys):
            if not row or archive != keys[row - 1][0]:
                runs.append([])
            runs[-1].append((key, time, -1 if page is None else page, position, row))
        order = pa.array([item[-1] for item in merge_runs(runs)], pa.int64())
        yield from table.take(order).combine_chunks().to_batches(max_chunksize=10_000)

    ranges = spark.read.parquet(runs_path).repartitionByRange(*RUN_ORDER)
    return ranges.sortWithinPartitions("archive", *RUN_ORDER).mapInArrow(merge, CAPTURE)
