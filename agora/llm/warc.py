"""Web archives whose records can be read one by one.

Crawled pages are first written as they come, one gzip stream over each whole
file.  Such a file can only be read from its start.  The normaliser inflates
each stream once, rewrites every record as a gzip member of its own and notes
where it lies in an index beside the archive, so that any record can then be
read alone.  On this pass a payload that another record already holds is
replaced by a reference to it.

Payloads never pass through a shuffle: only their digests do.  Every attempt
at a task writes files of its own, and only the files that a finished task
reported are read, so lost executors do no harm.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.work import cut_lineage, new_run_dir

CHUNK = 1 << 20
# A new archive is begun after this much payload, so files stay small enough
# for one task.
ARCHIVE_BYTES = 256 << 20
# Smaller payloads are always stored whole.
MIN_REVISIT_BYTES = 100


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a file, hdfs, s3 or gs URI."""
    return fs.FileSystem.from_uri(uri)


def http_head(payload_bytes: int) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()


def record_head(fields: dict[str, str]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode("utf-8")


class Inflated:
    """The bytes of a gzip file of any number of members, read in order."""

    def __init__(self, raw):
        self.raw, self.gzip, self.ready = raw, zlib.decompressobj(31), b""

    def more(self) -> bool:
        if self.gzip.eof:
            data, self.gzip = self.gzip.unused_data, zlib.decompressobj(31)
        else:
            data = self.gzip.unconsumed_tail
        data = data or self.raw.read(CHUNK)
        if data:
            self.ready += self.gzip.decompress(data, CHUNK)
        return bool(data)

    def head(self) -> dict[str, str] | None:
        """Fields of the next record, or None at the end."""
        while b"\r\n\r\n" not in self.ready:
            if not self.more():
                return None
        head, _, self.ready = self.ready.partition(b"\r\n\r\n")
        return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])

    def take(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self.more():
                raise EOFError("the archive ends inside a record")
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            yield part


def write_streams(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Write every page as a response record, one gzip stream a file.

    Returns ``path, id, payload_bytes, payload_digest`` for each record."""
    made = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = storage(folder)
        out, gzip, path, written = None, None, "", 0
        for batch in batches:
            rows = []
            for page, url, html in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if out is None:
                    path, written = f"{uuid.uuid4().hex}.warc.gz", 0
                    out, gzip = system.open_output_stream(posixpath.join(root, path), compression=None), zlib.compressobj(wbits=31)
                payload = (html.as_py() or "").encode("utf-8")
                digest = hashlib.sha256(payload).hexdigest()
                block = http_head(len(payload)) + payload
                head = record_head({
                    "WARC-Type": "response",
                    "WARC-Record-ID": f"<urn:page:{page}>",
                    "WARC-Date": made,
                    "WARC-Target-URI": " ".join((url.as_py() or "").split()),
                    "WARC-Payload-Digest": f"sha256:{digest}",
                    "Content-Type": "application/http; msgtype=response",
                    "Content-Length": str(len(block)),
                })
                out.write(gzip.compress(head + block + b"\r\n\r\n"))
                rows.append((path, page, len(payload), digest))
                written += len(payload)
                if written >= ARCHIVE_BYTES:
                    out.write(gzip.flush())
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["path", "id", "payload_bytes", "payload_digest"]).astype({"id": "Int64"}), preserve_index=False)
        if out is not None:
            out.write(gzip.flush())
            out.close()

    system, root = storage(folder)
    system.create_dir(root)
    slim = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return slim.mapInArrow(run, "path string, id bigint, payload_bytes bigint, payload_digest string")


def find_revisits(records: DataFrame) -> DataFrame:
    """Adds ``refers_to``: the smallest id with the same payload, or null for
    that record itself and for small payloads."""
    large = F.col("payload_bytes") >= MIN_REVISIT_BYTES
    # Grouping by a second column, which the digest decides, leaves the join
    # free to split a digest that very many records share.
    first = (
        records.where(large).groupBy("payload_digest", "payload_bytes").agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("payload_digest", "first")
    )
    repeated = large & (F.col("first") != F.col("id"))
    return records.join(first, "payload_digest", "left").select("path", "id", F.when(repeated, F.col("first")).alias("refers_to"))


def normalise(records: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive named in ``records`` with a gzip member for every
    record, and write its index beside it.

    Returns the index: ``path, offset, length`` of each member."""

    def rewrite(rows: pd.DataFrame) -> pd.DataFrame:
        system, root = storage(folder)
        name = rows["path"].iloc[0]
        revisits = rows.dropna(subset=["refers_to"]).set_index("id")["refers_to"].astype("int64").to_dict()
        target, offset, index = f"{uuid.uuid4().hex}-members.warc.gz", 0, []
        with (
            system.open_input_stream(posixpath.join(root, name), compression=None) as raw,
            system.open_output_stream(posixpath.join(root, target), compression=None) as out,
        ):
            stream = Inflated(raw)
            while (fields := stream.head()) is not None:
                size = int(fields["Content-Length"])
                page = fields["WARC-Record-ID"][len("<urn:page:") : -1]
                first = revisits.get(int(page)) if page != "None" else None
                parts = stream.take(size)
                if first is not None:
                    head = b"".join(parts).partition(b"\r\n\r\n")[0] + b"\r\n\r\n"
                    fields |= {
                        "WARC-Type": "revisit",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                        "WARC-Refers-To": f"<urn:page:{first}>",
                        "Content-Length": str(len(head)),
                    }
                    parts = iter([head])
                gzip, length = zlib.compressobj(wbits=31), 0
                for part in (record_head(fields), *parts, b"\r\n\r\n"):
                    length += out.write(gzip.compress(part))
                length += out.write(gzip.flush())
                index.append((target, offset, length))
                offset += length
                for _ in stream.take(4):  # the empty lines after a record
                    pass
        with system.open_output_stream(posixpath.join(root, f"{target}.index"), compression=None) as out:
            out.write("".join(json.dumps({"offset": o, "length": n}) + "\n" for _, o, n in index).encode())
        return pd.DataFrame(index, columns=["path", "offset", "length"])

    # A fixed count, because Spark sees few bytes here and would gather all
    # archives into one task.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(tasks, "path").groupBy("path").applyInPandas(rewrite, "path string, offset bigint, length bigint")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read single records through the index: ``id, payload_bytes,
    payload_digest, record_type, refers_to``; a response whose payload does
    not match its digest raises."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = storage(folder)
        for batch in batches:
            rows = []
            for path, members in batch.groupby("path", sort=False):
                with system.open_input_file(posixpath.join(root, path)) as file:
                    for offset, length in zip(members["offset"], members["length"]):
                        file.seek(offset)
                        head, _, rest = zlib.decompress(file.read(length), 31).partition(b"\r\n\r\n")
                        fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
                        http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                        size = int(http.rpartition(b": ")[2])
                        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].partition(":")[2]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: the payload at {offset} does not match its digest")
                        ids = [fields.get(k, "None>")[len("<urn:page:") : -1] for k in ("WARC-Record-ID", "WARC-Refers-To")]
                        ids = [int(i) if i.lstrip("-").isdigit() else None for i in ids]
                        rows.append((ids[0], size, digest, kind, ids[1]))
            found = pd.DataFrame(rows, columns=["id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield found.astype({"id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(run, "id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write all pages to archives in ``folder``, normalise them, and read
    every record back.

    ``folder`` must be new and reachable from every executor; by default it is
    made below ``spark.checkpoint.dir``.  Of pages with equal payloads of at
    least 100 bytes, the one with the smallest id is stored as a response and
    the others as revisits that refer to it.  Returns ``id_col, payload_bytes,
    payload_digest, record_type, refers_to``, one row per page; a null page is
    an empty payload.  Repeated rows give a record each."""
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    # Each step that writes files runs once; its report is kept.
    records = cut_lineage(write_streams(pages, folder, id_col, url_col, html_col))
    index = cut_lineage(normalise(find_revisits(records), folder))
    return read_records(index, folder).withColumnRenamed("id", id_col)
