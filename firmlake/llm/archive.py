"""WARC archives of web pages with a two-level capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.common import partitions, saved
from firmlake.session import work_dir

#: Captures in one compressed index block.
BLOCK_CAPTURES = 500
DATE = "1970-01-01T00:00:00Z"


def reversed_host_key(url: Column) -> Column:
    """``http://www.a.org/x`` as ``org,a,www)/x``: pages of a site and of its parents sort together."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][\w+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member holding a response, or a revisit whose HTTP header tells the payload's length."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 1, mtime=0)


def parse_record(member: bytes) -> dict:
    """Header fields and payload of one record; a response's payload is checked against its digest."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    found = {
        "page_id": int(fields["WARC-Record-ID"][10:-1]),
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
        "refers_to": int(fields["WARC-Refers-To"][10:-1]) if "WARC-Refers-To" in fields else None,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }
    if found["payload"] is not None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of page {found['page_id']} does not match its digest")
    return found


FILES = "file string, first_key string, first_id long, last_key string, last_id long, directory binary"


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files below ``folder``; returns one row per file.

    Pages are sorted by reversed-host key.  Beside each archive lies an index of
    compressed blocks of (key, page_id, offset, length) lines; the returned row
    has the file's key range and its sparse ``directory``, the first key and the
    place of each block.  Of pages with equal payloads of ``revisit_bytes`` or
    more, the one with the largest ``page_id`` is stored, the others point to it.
    Null html is an empty payload, a null url an empty one; rows without a
    ``page_id``, which nothing could look up, are left out.  ``folder`` must be
    reachable from all executors; a repeated task writes new files and only
    those of the attempt that finished are listed.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.where("page_id is not null").select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"))
    pages = pages.withColumn("sha", F.sha1(F.col("html").cast("binary")))
    sizes = pages.where(F.octet_length("html") >= revisit_bytes).groupBy("sha")
    stored = sizes.agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(saved(stored, "stored-payloads"), "sha", "left")
    pages = pages.withColumn("refers_to", F.when(F.col("stored") != F.col("page_id"), F.col("stored")))
    pages = pages.select(reversed_host_key(F.col("url")).alias("key"), "page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"pages-{uuid.uuid4().hex}"
        offset, place, lines, directory, last = 0, 0, [], [], None

        def close_block(index) -> int:
            block = zlib.compress("\n".join(f"{k}\t{i}\t{o}\t{n}" for k, i, o, n in lines).encode(), 6)
            index.write(block)
            directory.append(f"{lines[0][0]}\t{lines[0][1]}\t{place}\t{len(block)}")
            return place + len(block)

        first = None
        with (
            store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as archive,
            store.open_output_stream(f"{path}/{name}.cdx", compression=None) as index,
        ):
            for batch in batches:
                for key, page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    key = key.translate(_LINE)
                    member = record(page_id, url, text.encode(), refers_to)
                    archive.write(member)
                    last = key, page_id
                    first = first or last
                    lines.append((key, page_id, offset, len(member)))
                    offset += len(member)
                    if len(lines) == BLOCK_CAPTURES:
                        place = close_block(index)
                        lines = []
            if lines:
                close_block(index)
        if first:
            row = [f"{folder}/{name}", *first, *last, zlib.compress("\n".join(directory).encode())]
            names = [c.split()[0] for c in FILES.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))])

    ranges = pages.repartitionByRange(partitions(pages.sparkSession), "key", "page_id")
    return saved(ranges.sortWithinPartitions("key", "page_id").mapInArrow(write, FILES), "archive-files")


#: Tabs and line ends part the fields and lines of an index block.
_LINE = {9: "%09", 10: "%0A", 13: "%0D"}

CAPTURES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_captures(files: DataFrame, wanted: DataFrame, with_payload: bool = False) -> DataFrame:
    """Look up ``wanted`` (page_id, url) in archives listed by :func:`write_archives` and read their records.

    A binary search over the files' key ranges (one row per archive) sends each
    request to its file.  There a second search in the sparse directory finds the
    block, a third the capture, and one range read fetches a block's records.
    """
    listed = [(r.first_key, r.first_id, r.file) for r in files.select("first_key", "first_id", "file").collect()]
    listed.sort(key=lambda r: (r[0].encode(), r[1]))
    starts, names = [(r[0].encode(), r[1]) for r in listed], [r[2] for r in listed]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [k.translate(_LINE) for k in batch.column("key").to_pylist()]
            ids = batch.column("page_id").to_pylist()
            at = [bisect_right(starts, (k.encode(), i)) - 1 for k, i in zip(keys, ids)]
            rows = [(names[a], k, i) for a, k, i in zip(at, keys, ids) if a >= 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.int64()))]
                if rows
                else [pa.array([], t) for t in (pa.string(), pa.string(), pa.int64())],
                ["file", "key", "page_id"],
            )

    def fetch(requests: pa.Table, own: pa.Table) -> pa.Table:
        name, packed_directory = own.column("file")[0].as_py(), own.column("directory")[0].as_py()
        store, path = fs.FileSystem.from_uri(name)
        directory = [line.split("\t") for line in zlib.decompress(packed_directory).decode().split("\n")]
        heads = [(k.encode(), int(i)) for k, i, _, _ in directory]
        blocks: dict[int, list[tuple[bytes, int]]] = {}
        for k, i in zip(requests.column("key").to_pylist(), requests.column("page_id").to_pylist()):
            wish = k.encode(), i
            blocks.setdefault(max(bisect_right(heads, wish) - 1, 0), []).append(wish)
        found = []
        with store.open_input_file(f"{path}.cdx") as index, store.open_input_file(f"{path}.warc.gz") as archive:
            for b, wishes in blocks.items():
                index.seek(int(directory[b][2]))
                lines = zlib.decompress(index.read(int(directory[b][3]))).decode().split("\n")
                captures = [(k.encode(), int(i), int(o), int(n)) for k, i, o, n in (x.split("\t") for x in lines)]
                keys = [c[:2] for c in captures]
                hits: dict[int, int] = {}
                for wish in wishes:
                    at = bisect_right(keys, wish) - 1
                    if at >= 0 and keys[at] == wish:
                        hits[at] = hits.get(at, 0) + 1
                if not hits:
                    continue
                begin = captures[min(hits)][2]
                archive.seek(begin)
                data = archive.read(captures[max(hits)][2] + captures[max(hits)][3] - begin)
                for at, times in hits.items():
                    _, _, offset, size = captures[at]
                    row = parse_record(data[offset - begin : offset - begin + size])
                    if not with_payload:
                        del row["payload"]
                    found += [row] * times
        return pa.Table.from_pylist(found, schema=arrow)

    arrow = pa.schema(
        [
            ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
        + [("payload", pa.binary())] * with_payload
    )
    requests = wanted.where("page_id is not null").select(reversed_host_key(F.col("url")).alias("key"), "page_id")
    requests = requests.mapInArrow(route, "file string, key string, page_id long")
    # Few requests stand for much reading: an explicit number of partitions is never merged into fewer tasks.
    n = partitions(wanted.sparkSession)
    directories = files.select("file", "directory").repartition(n, "file")
    pairs = requests.repartition(n, "file").groupBy("file").cogroup(directories.groupBy("file"))
    return pairs.applyInArrow(
        lambda left, right: fetch(left, right) if left.num_rows else arrow.empty_table(),
        CAPTURES + ", payload binary" * with_payload,
    )


def archive_folder(spark) -> str:
    """A new folder for archives below the session's shared checkpoint folder, as a URI."""
    path = work_dir(spark, f"llm/archives-{uuid.uuid4().hex}")
    return path if ":" in path.split("/")[0] else f"file://{path}"
