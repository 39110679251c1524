"""WARC archives: writing pages as records, and a data source that reads them.

Pages become records in a text column, and Spark's text writer puts them into
archive files, so archives can lie in any store and a lost task leaves no half
files.  Of pages with equal payloads one is kept as ``response``; the others are
``revisit`` records without a body that refer to it.

``WarcSource`` reads archives (``.gz`` too), one partition per file.  It parses
a record's headers first.  Filters on the header columns are pushed down, and
the payload of a record that fails them, or of all records if the read schema
has no ``payload``, is passed over without being decoded; in an archive that is
not compressed it is not even read.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull
from pyspark.sql.types import StructType

from tankobon.session import ship_package

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "refers_to string, headers map<string,string>, payload_length long, payload binary")
_HEADER_COLUMNS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
                   "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SMALLEST_REVISIT = 100
#: Revisits that are sent to every task; more of them are joined by a shuffle.
SENT_REVISITS = 200_000
BATCH_BYTES = 1 << 24


def _record(kind: Column, record_id: Column, uri: Column, digest: Column, refers_to: Column, length: Column,
            body: Column) -> Column:
    """One record as text, without the empty lines that end it."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    length.cast("string"), F.lit("\r\n\r\n"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    profile = F.when(refers_to.isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind), line("WARC-Record-ID", record_id),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", uri), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        line("WARC-Refers-To", refers_to), line("WARC-Profile", profile),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit("\r\n\r\n"), http, body)


def write_pages(pages: DataFrame, path: str, compression: str = "none") -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archive files under ``path``.

    The payload is the html in UTF-8, empty for null.  Of rows with equal
    payloads of at least ``SMALLEST_REVISIT`` bytes, that with the smallest
    page_id is a response and the others revisit it.  A null url leaves its
    header out; a row without a page_id is always a response, with an empty id.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", body.alias("html"), F.sha2(body, 256).alias("digest"),
                          F.octet_length(body).alias("length"))
    large = hashed.where(F.col("length") >= SMALLEST_REVISIT).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (large.join(firsts, "digest").where("page_id > first")
                .select("page_id", "digest", "first").distinct())
    if revisits.limit(SENT_REVISITS + 1).count() <= SENT_REVISITS:
        revisits = F.broadcast(revisits)
    joined = hashed.join(revisits, ["page_id", "digest"], "left")
    again = F.col("first").isNotNull()
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    record = _record(F.when(again, "revisit").otherwise("response"), urn(F.col("page_id")),
                     F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.col("digest"),
                     F.when(again, urn(F.col("first"))), F.col("length"), F.when(again, "").otherwise(F.col("html")))
    joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path)


def page_number(urn: Column) -> Column:
    """The page_id in a record id that ``write_pages`` has made, else null."""
    return F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def read_warc(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """The records of all archives under ``path``; ``schema`` names the columns wanted."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(schema).load(path)


class WarcSource(DataSource):
    """Archive files as a table of records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.wanted: list[tuple[str, frozenset | None]] = []  # header and allowed values; None: any

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take the filters on single header columns; give back the others."""
        for f in filters:
            header = _HEADER_COLUMNS.get(".".join(getattr(f, "attribute", ())))
            if header and isinstance(f, EqualTo):
                self.wanted.append((header, frozenset([f.value])))
            elif header and isinstance(f, In):
                self.wanted.append((header, frozenset(f.value)))
            elif header and isinstance(f, IsNotNull):
                self.wanted.append((header, None))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = _store(self.path)
        if store.get_file_info(root).type == pyarrow.fs.FileType.File:
            return [ArchiveFile(self.path)]
        files = store.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
        prefix = self.path.rstrip("/")
        return [ArchiveFile(prefix + f.path[len(root.rstrip("/")):]) for f in files
                if f.is_file and f.size and not f.base_name.startswith(("_", "."))] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        types = {"headers": pa.map_(pa.string(), pa.string()), "payload_length": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for row in self.records(partition.path) if partition.path else ():
            rows.append(row)
            size += len(row.get("payload") or b"") + 500
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, path: str) -> Iterator[dict]:
        """The records that pass the pushed filters, with the columns of the read schema."""
        store, name = _store(path)
        with store.open_input_file(name) as file:
            stream = gzip.open(file) if name.endswith(".gz") else io.BufferedReader(file, 1 << 20)
            while version := stream.readline():
                if not version.strip():
                    continue
                if not version.startswith(b"WARC/"):
                    raise ValueError(f"{path}: no record begins with {version[:40]!r}")
                headers = dict(_headers(stream))
                length = int(headers["content-length"])
                if all(headers.get(h) is not None if values is None else headers.get(h) in values
                       for h, values in self.wanted):
                    yield self.row(headers, stream, length)
                else:
                    stream.seek(length, io.SEEK_CUR)

    def row(self, headers: dict[str, str], stream: io.BufferedIOBase, length: int) -> dict:
        row = {column: headers.get(header) for column, header in _HEADER_COLUMNS.items()}
        row["headers"] = list(headers.items())
        http = {}
        if headers.get("content-type", "").startswith("application/http"):
            status = stream.readline()
            lines = [status]
            http = dict(_headers(stream, lines))
            length -= sum(map(len, lines))
        row["payload_length"] = int(http.get("content-length", length))
        if "payload" in self.columns:
            row["payload"] = stream.read(length)
        else:
            stream.seek(length, io.SEEK_CUR)
        return row


def _headers(stream: io.BufferedIOBase, lines: list[bytes] | None = None) -> Iterator[tuple[str, str]]:
    """Names in small letters and values, up to the empty line; ``lines`` gets what was read."""
    while (line := stream.readline()).strip():
        if lines is not None:
            lines.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        yield name.strip().lower(), value.strip()
    if lines is not None:
        lines.append(line)
