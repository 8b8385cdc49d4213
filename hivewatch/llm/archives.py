"""Web archives (WARC): writing captures, reading them back, and an index in global order.

Each archive is read by one task into a sorted run of index entries.  The runs are then merged by
address and time, each range of addresses by a task that streams all runs through a loser tree.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hivewatch.functions.time import as_utc_wallclock
from hivewatch.session import work_dir

LEAST_REVISIT = 1000        # bytes; shorter payloads are stored again rather than referred to
ARCHIVE_RECORDS = 50_000    # most records of one archive
RANGE_ENTRIES = 10_000      # index entries that a merging task should get
MOST_RANGES = 10_000        # beyond this, ranges grow; merging streams them
_GROUP_BYTES = 256 << 10    # a merging task holds about one such group of every run
_URN = "urn:capture:"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in the base-32 digits that archives use: five digits become four."""
    parts = [F.lpad(F.conv(F.substring(sha1, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _revisits(spark: SparkSession, captures: DataFrame, least_revisit: int) -> DataFrame:
    """``id`` and ``refers_to`` of the captures whose payload a later one has, too.

    They are stored first, so that the join with the payloads is planned by their true size.
    """
    digests = captures.select("id", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("bytes")).where(
        F.col("bytes") >= least_revisit)
    latest = digests.groupBy("sha1", "bytes").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    folder = work_dir(spark, "revisits")
    digests.join(latest.drop("n"), ["sha1", "bytes"]).where("id <> refers_to").select("id", "refers_to").distinct().write.parquet(folder)
    return spark.read.parquet(folder)


def write_archives(captures: DataFrame, folder: str, capture_id: str, url: str = "url", payload: str = "html",
                   captured_at: Column | None = None, least_revisit: int = LEAST_REVISIT) -> None:
    """Writes each capture as a WARC 1.1 record into archives in ``folder``.

    Of captures with equal payloads of at least ``least_revisit`` bytes, the one with the largest id
    is a response; the others are revisits, which name it instead of repeating the payload.
    Ids are whole numbers; rows without one are left out.  A null payload is empty, a null address is left
    out, and line breaks and spaces in an address are escaped.  ``captured_at`` is the time of
    writing unless given.
    """
    spark = captures.sparkSession
    rows = captures.select(
        F.col(f"`{capture_id}`").cast("long").alias("id"), F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit("").cast("binary")).alias("payload"),
        F.regexp_replace(F.regexp_replace(F.regexp_replace(F.col(f"`{url}`").cast("string"), "\r", "%0D"), "\n", "%0A"), " ", "%20").alias("url"),
        F.date_format(as_utc_wallclock(F.current_timestamp() if captured_at is None else captured_at),
                      "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("date")).where("id is not null")
    linked = rows.join(_revisits(spark, rows, least_revisit), "id", "left")
    again, end = F.col("refers_to").isNotNull(), F.lit("\r\n")
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, end), F.lit(""))
    names = lambda number: F.concat(F.lit(f"<{_URN}"), number.cast("string"), F.lit(">"))
    size = F.octet_length("payload")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", names(F.col("id"))), header("WARC-Refers-To", names(F.col("refers_to"))),
        header("WARC-Profile", F.when(again, F.lit(_PROFILE))), header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.col("date")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.sha1("payload")))),
        # An extension field: a revisit does not show how long its payload was.
        header("WARC-Payload-Length", size.cast("string")), header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", (F.when(again, 0).otherwise(size) + len(_HTTP)).cast("string")), end, F.lit(_HTTP),
        F.when(again, F.lit("")).otherwise(F.col("payload").cast("string")), end)
    # The text writer puts bytes into the file as they are and adds the record's last line break.
    linked.select(record.alias("value")).write.option("lineSep", "\r\n").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def url_key(url: str | None) -> str:
    """An address as its sort key: the host's parts from last to first, then the rest, in lower case."""
    found = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*)([^#]*)", (url or "").lower())
    return ",".join(reversed(found[1].split("."))) + ")" + (found[2] or "/") if found else (url or "").lower()


def _open(name: str) -> io.BufferedIOBase:
    from pyarrow import fs
    store, place = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", name))
    return store.open_input_file(place)


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Where each record of an archive begins, its named fields in lower case, and its content."""
    at = 0
    while line := stream.readline():
        start, at = at, at + len(line)
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {start}")
        fields: dict[str, str] = {}
        while (line := stream.readline()).strip():
            at += len(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        content = stream.read(int(fields["content-length"]))
        at += len(line) + len(content)
        if len(content) < int(fields["content-length"]):
            raise ValueError(f"the record at byte {start} is cut off")
        yield start, fields, content


_ENTRY = pa.schema({
    "key": pa.string(), "url": pa.string(), "captured_at": pa.string(), "record_id": pa.string(), "record_type": pa.string(),
    "payload_digest": pa.string(), "payload_bytes": pa.int64(), "refers_to": pa.string(), "intact": pa.bool_(),
    "archive": pa.string(), "start": pa.int64()})
_ENTRY_SQL = ", ".join(f"{f.name} {({'int64': 'long', 'bool': 'boolean'}).get(str(f.type), 'string')}" for f in _ENTRY)


def _entries(archive: str) -> Iterator[tuple]:
    """Index entries of an archive's responses, revisits and plain resources."""
    with _open(archive) as file:
        stream = gzip.GzipFile(fileobj=file) if archive.endswith(".gz") else io.BufferedReader(file, 1 << 20)
        for start, fields, content in warc_records(stream):
            kind = fields.get("warc-type")
            if kind not in ("response", "revisit", "resource"):
                continue
            named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            digest = base64.b32decode(named).hex() if len(named) == 32 else None
            size, intact = fields.get("warc-payload-length"), None
            if kind != "revisit":
                payload = content.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else content
                found, size = hashlib.sha1(payload).hexdigest(), len(payload)
                digest, intact = found, digest in (None, found)
            url, date, record = fields.get("warc-target-uri"), fields.get("warc-date", ""), fields.get("warc-record-id", "").strip("<>")
            refers = fields.get("warc-refers-to")
            yield (f"{url_key(url)} {date} {record}", url, date, record, kind, digest, size and int(size),
                   refers and refers.strip("<>"), intact, archive, start)


def _batches(rows: Iterable[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), _ENTRY)], schema=_ENTRY)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), _ENTRY)], schema=_ENTRY)


def merge_runs(runs: Iterable[Iterator[tuple]]) -> Iterator[tuple]:
    """All rows of sorted runs in order, by a tree that keeps the loser of each match between runs."""
    runs = list(runs)
    ended = (True,)
    take = lambda i: next(((False, row, i) for row in runs[i]), ended)
    heads, losers = [take(i) for i in range(len(runs))], [-1] * max(len(runs), 1)

    def play(winner: int) -> None:
        at = (winner + len(runs)) // 2
        while at:
            if losers[at] < 0:      # the first to come here waits for its opponent
                losers[at] = winner
                return
            if heads[losers[at]] < heads[winner]:
                losers[at], winner = winner, losers[at]
            at //= 2
        losers[0] = winner

    for i in reversed(range(len(runs))):
        play(i)
    while runs and heads[losers[0]] is not ended:
        best = losers[0]
        yield heads[best][1]
        heads[best] = take(best)
        play(best)


def _run_rows(name: str, low: str | None, high: str | None) -> Iterator[tuple]:
    """A stored run's rows with ``low`` <= key < ``high``, reading only groups that may hold some."""
    from pyarrow import parquet
    with _open(name) as file:
        run = parquet.ParquetFile(file)
        groups = []
        for i in range(run.num_row_groups):
            found = run.metadata.row_group(i).column(0).statistics
            if found is None or not found.has_min_max or (high is None or found.min < high) and (low is None or found.max >= low):
                groups.append(i)
        for i in groups:
            for batch in run.iter_batches(1024, row_groups=[i]):
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if high is not None and row[0] >= high:
                        return
                    if low is None or row[0] >= low:
                        yield row


def capture_index(spark: SparkSession, archives: str, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """One row per capture in ``archives``, all in order of address and time.

    ``key`` holds the sortable address, the time and the record's id.  ``payload_digest`` is a hexadecimal SHA-1
    and ``intact`` tells whether a response's payload still has it.  Archives may be compressed with
    gzip; other kinds of records are skipped, and archives cut off inside a record are an error.  ``archives``
    must be in a file system that Arrow can open.
    """
    files = spark.read.format("binaryFile").load(archives).where("length > 0").select("path")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [name for batch in batches for name in batch.column(0).to_pylist()]
        yield from _batches(sorted(entry for name in names for entry in _entries(name)))

    folder = work_dir(spark, "capture-runs")
    files.repartition(max(files.count(), 1)).mapInArrow(read, _ENTRY_SQL).write.option("parquet.block.size", _GROUP_BYTES).parquet(folder)
    stored = spark.read.schema(_ENTRY_SQL).parquet(folder)
    runs, ranges = stored.inputFiles(), min(max(stored.count() // range_entries, 1), MOST_RANGES)
    # Bounds come from a small random sample; they only decide how evenly the tasks are loaded.
    keys = sorted(r.key for r in stored.select("key").orderBy(F.xxhash64("key")).limit(32 * ranges).collect())
    bounds = [keys[len(keys) * i // ranges] for i in range(1, ranges)]

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                low, high = (bounds[i - 1] if i else None), (bounds[i] if i < len(bounds) else None)
                yield from _batches(merge_runs(_run_rows(name, low, high) for name in runs))

    return spark.range(0, ranges, 1, ranges).mapInArrow(merge, _ENTRY_SQL)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and found again in their index."""
    folder = f"{work_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder, "page_id")
    number = lambda name: F.substring(name, len(_URN) + 1, 20).cast("long")
    return capture_index(spark, f"{folder}/part-*").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "key", "captured_at", "archive", "start", "intact")
