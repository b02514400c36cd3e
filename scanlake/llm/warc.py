"""Write web pages to WARC archives and read archives of any origin with Spark.

``warc`` is a data source. Its columns are header fields: column ``warc_type`` holds the
field WARC-Type, ``content_length`` Content-Length, and so on for any field. Two columns are
not fields: ``http_headers``, the head of an HTTP message, and ``payload``, the bytes after it
(or the whole block of another record). Conditions on fields, given as the option ``where``,
apply as soon as a record's header is parsed. The block of a record that they rule out, or
of any record if no column needs it, is skipped without being read.

Conditions are an option because Spark 4.1 keeps the filters that it pushes to a Python
source for every later use of the same DataFrame, which then lacks rows.

Archives are plain or gzip files, found by pyarrow's file systems: a local or mounted folder,
or a URI such as ``hdfs://`` or ``s3://``. One task reads whole files.
"""

from __future__ import annotations

import gzip
import io
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

FIELDS = "warc_record_id string, warc_type string, warc_date string, warc_target_uri string, warc_refers_to string, warc_payload_digest string, content_type string, content_length string"
BLOCK_COLUMNS = {"http_headers", "payload"}
TASK_BYTES = 128 << 20
BATCH_BYTES = 8 << 20


@dataclass
class Archives(InputPartition):
    """Files that one task reads."""

    paths: list[str]


def read_header(file: io.BufferedIOBase, path: str) -> dict[str, str] | None:
    """Fields of the next record by column name, or None at the end; the file then stands at its block."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"{path}: no WARC record where one should begin: {line[:80]!r}")
    fields, name = {}, None
    while (line := file.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError(f"{path}: the archive ends inside a record's header")
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower().replace("-", "_")
            fields[name] = value.strip()
    return fields


def read_block(file: io.BufferedIOBase, fields: dict, path: str) -> dict[str, str | bytes | None]:
    """The HTTP head, if there is one, and the payload of the record whose header was just read."""
    size = int(fields["content_length"])
    block = file.read(size)
    if len(block) < size:
        raise ValueError(f"{path}: the archive ends inside a record's block")
    if not fields.get("content_type", "").lower().startswith("application/http"):
        return {"http_headers": None, "payload": block}
    head, _, payload = block.partition(b"\r\n\r\n")
    return {"http_headers": head.decode("utf-8", "replace"), "payload": payload}


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, where: dict[str, str]):
        self.path, self.columns, self.where = path, schema.names, where

    def partitions(self) -> list[Archives]:
        """Files below the path, dealt into parts of about TASK_BYTES; hidden names are left out."""
        system, root = fs.FileSystem.from_uri(self.path)
        info = system.get_file_info(root)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        found = [info] if info.is_file else system.get_file_info(fs.FileSelector(root, recursive=True))
        parts, room = [Archives([])], TASK_BYTES
        for file in sorted((f for f in found if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if file.size > room and parts[-1].paths:
                parts.append(Archives([]))
                room = TASK_BYTES
            parts[-1].paths.append(file.path)
            room -= file.size
        return parts

    def _wanted(self, fields: dict) -> bool:
        return all(name in fields and re.fullmatch(pattern, fields[name]) for name, pattern in self.where.items())

    def _records(self, system: fs.FileSystem, path: str) -> Iterator[tuple[dict, int]]:
        """Wanted records of one file with the number of bytes that each holds in memory."""
        with system.open_input_file(path) as raw:
            zipped = raw.read(2) == b"\x1f\x8b"
            raw.seek(0)
            file = gzip.GzipFile(fileobj=raw) if zipped else io.BufferedReader(raw, 1 << 20)
            while (fields := read_header(file, path)) is not None:
                size = int(fields["content_length"])
                if not self._wanted(fields):
                    file.seek(size, io.SEEK_CUR)
                elif BLOCK_COLUMNS.isdisjoint(self.columns):
                    file.seek(size, io.SEEK_CUR)
                    yield fields, 1000
                else:
                    yield fields | read_block(file, fields, path), 1000 + size

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([(name, pa.binary() if name == "payload" else pa.string()) for name in self.columns])
        rows, held = [], 0
        for path in partition.paths:
            for record, size in self._records(system, path):
                rows.append({name: record.get(name) for name in self.columns})
                held += size
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{FIELDS}, http_headers string, payload binary"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, json.loads(self.options.get("where", "{}")))


def read_archives(spark: SparkSession, path: str, columns: str | None = None, where: dict[str, str] | None = None) -> DataFrame:
    """Records of the archives below ``path``, with the given columns (all strings, payload binary).

    ``where`` maps fields to regular expressions that their whole values must match, such as
    ``{"warc_type": "response|resource"}``; records without the field are left out. A
    missing path and a damaged archive are errors; a folder without archives gives no rows.
    """
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc").option("where", json.dumps(where or {}))
    return (reader.schema(columns) if columns else reader).load(path)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers state it."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload and refers_to of each page (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the largest id
    keeps its payload; the others refer to it. ``refers_to`` is null for pages that keep
    theirs. A null html is an empty payload. Rows that repeat the largest id all keep their
    payload; pages without an id refer to one that has an id, if there is any.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    kept = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return rows.join(kept, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def _record_id(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def page_of(record_id: str) -> Column:
    """The page's id in a record id that :func:`write_pages` wrote."""
    return F.regexp_extract(record_id, "^<urn:page:(.+)>$", 1)


def write_pages(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, payload, refers_to) as WARC 1.1 records to a new folder.

    Each is an HTTP response in UTF-8. A page that refers to another becomes a revisit
    record: it has the HTTP head and the payload's digest, not the payload. Line breaks in
    urls are percent-encoded. Spark's text writer commits the files, so tasks may be repeated.
    Each file is compressed as a whole, for reading from its start.
    """
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload").cast("string"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": now,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest(F.col("payload"))),
        "WARC-Refers-To": F.when(revisit, _record_id("refers_to")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(head) + F.octet_length(body)).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    pages.select(F.concat(header, head, body)).write.text(path, compression="gzip", lineSep="\r\n\r\n")
