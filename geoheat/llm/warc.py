"""Write pages as WARC archives and read them back.

Records are dealt into shards by ranges of their id, chosen from a histogram of
their bytes, and sorted by id within a shard. A shard is written as one or more
files, a new one whenever the compressed size reaches a limit. Shards, file names,
record ids and headers depend on the records alone, so a task that runs again
writes the same bytes.

Each file is written under a temporary name and then renamed. The manifest, a
table of the finished files, is committed last; readers open only what it names,
so leftovers of lost tasks are never read.

Payloads of ``SHARED_BYTES`` or more that several pages hold are stored once: the
page with the smallest id has the response record, the others revisit it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoheat.llm.sorted_groups import batches_of, groups
from geoheat.sources.store import new_run_dir, stage

#: Least size of a payload that is stored once for all pages that hold it.
SHARED_BYTES = 100
#: Payload bytes in a shard, and compressed bytes in a file.
SHARD_BYTES, FILE_BYTES = 48 << 20, 256 << 20
#: Ranges of ids in the histogram that shards are made from.
_BINS = 1 << 14
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = pa.schema([("file", pa.string()), ("shard", pa.int64()), ("records", pa.int64()), ("bytes", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64())])
_RECORDS = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload string"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^file:/(?!//)/*", "file:///", uri))


def _record(kind: str, name: str, date: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"), ("WARC-Date", date), *fields]
    head += [("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"), ("Content-Length", str(len(block)))]
    data = b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"
    pack = zlib.compressobj(5, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def page_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The response record of a page, or the revisit record if another page holds its payload."""
    uri = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [("Page-Id", str(page_id)), ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    fields += [("WARC-Target-URI", uri)] if uri else []
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        return _record("response", f"{page_id}/{digest}", date, fields, http + payload)
    first = uuid.uuid5(uuid.NAMESPACE_URL, f"{refers_to}/{digest}")
    fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<urn:uuid:{first}>"), ("Refers-To-Page-Id", str(refers_to))]
    return _record("revisit", f"{page_id}/{digest}/{refers_to}", date, fields, http)


def _shards(payloads: DataFrame) -> tuple[DataFrame, F.Column]:
    """The shard of every range of ids (at most ``_BINS`` rows), and the range of a row."""
    low, high = payloads.agg(F.coalesce(F.min("id"), F.lit(0)), F.coalesce(F.max("id"), F.lit(0))).first()
    width = (high - low) // _BINS + 1
    of = F.floor((F.col("id") - F.lit(low)) / F.lit(width)).cast("bigint")
    sizes = payloads.groupBy(of.alias("bin")).agg(F.sum("bytes").alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select("bin", F.floor(F.coalesce(before, F.lit(0)) / SHARD_BYTES).alias("shard")), of


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page below ``folder`` and return the manifest.

    A null payload is written as an empty one, a null URL is left out. Rows that
    repeat an id get a record each; those that repeat the first holder of a
    payload are responses too. Rows without an id cannot be named and are not
    written. An empty table gives an empty manifest. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")).where("id IS NOT NULL")
    payloads = stage(rows.select("id", F.octet_length("html").alias("bytes"), F.sha2("html", 256).alias("digest")), "warc-digests")
    holders = payloads.where(F.col("bytes") >= SHARED_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    revisits = payloads.join(holders, "digest").where("id != first").select("id", "digest", F.col("first").alias("refers_to")).distinct()
    shards, of = _shards(payloads)

    # A page's revisit row travels beside it and is read first, so the payloads are shuffled once.
    page_rows = rows.select("id", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("bigint").alias("refers_to"))
    notes = revisits.select("id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "refers_to")
    dealt = page_rows.unionByName(notes).withColumn("bin", of).join(F.broadcast(shards), "bin")
    dealt = dealt.select("shard", "id", "kind", "url", "html", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)

        def records(one_shard: Iterator[tuple]) -> Iterator[tuple[int, int, bytes]]:
            for (shard, page_id), members in one_shard:
                revisited = {m[5]: m[6] for m in members if m[2] == 0}
                for _, _, kind, url, html, _, _ in members:
                    if kind:
                        payload = html.encode("utf-8", "surrogatepass")
                        digest = hashlib.sha256(payload).hexdigest()
                        yield shard, page_id, page_record(page_id, url, payload, digest, revisited.get(digest), date)

        def finished() -> Iterator[tuple]:
            out = None
            for shard, page_id, data in records(groups(batches, 2)):
                if out and (shard != out["shard"] or out["bytes"] + len(data) > FILE_BYTES):
                    yield close(out)
                    out = start(shard, out["number"] + 1 if shard == out["shard"] else 0, page_id)
                out = out or start(shard, 0, page_id)
                out["stream"].write(data)
                out.update(bytes=out["bytes"] + len(data), records=out["records"] + 1, last=page_id)
            if out:
                yield close(out)

        def start(shard: int, number: int, first: int) -> dict:
            name = f"pages-{shard:06d}-{number:04d}.warc.gz"
            temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
            out = {"shard": shard, "number": number, "name": name, "temporary": temporary, "stream": store.open_output_stream(temporary, compression=None), "records": 0, "first": first}
            info = _record("warcinfo", name, date, [("WARC-Filename", name), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
            out["stream"].write(info)
            return out | {"bytes": len(info)}

        def close(out: dict) -> tuple:
            out["stream"].close()
            store.move(out["temporary"], f"{path}/{out['name']}")
            return out["name"], out["shard"], out["records"], out["bytes"], out["first"], out["last"]

        yield from batches_of(finished(), _MANIFEST, size=1)

    ordered = dealt.repartition("shard").sortWithinPartitions("shard", "id", "kind", "url", "html")
    written = ordered.mapInArrow(write, "file string, shard bigint, records bigint, bytes bigint, first_id bigint, last_id bigint")
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(written.schema).parquet(f"{folder}/manifest")


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while (line := stream.readline().strip()):
        key, _, value = line.partition(b":")
        found[key.decode().lower()] = value.strip().decode()
    return found


def read_records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record; a block that does not match its digest raises ``ValueError``."""
    while version := stream.readline():
        if not version.strip():
            continue
        fields = _fields(stream)
        block = stream.read(int(fields["content-length"]))
        if fields["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        yield fields, block


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The page records of the archives that the manifest below ``folder`` names.

    Returns ``page_id, url, record_type, payload_bytes, payload_digest, refers_to,
    payload``; size and digest are those of the full payload, which a revisit
    record does not hold. Without ``payloads`` that column is null throughout.
    """
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
    schema = pa.schema([(c.split()[0], t) for c, t in zip(_RECORDS.split(", "), types)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)

        def pages() -> Iterator[tuple]:
            for name in (n for batch in batches for n in batch.column(0).to_pylist()):
                with store.open_input_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for fields, block in read_records(stream):
                        if "page-id" not in fields:
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        first = fields.get("refers-to-page-id")
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        text = payload.decode("utf-8", "surrogatepass") if payloads and first is None else None
                        yield int(fields["page-id"]), fields.get("warc-target-uri"), fields["warc-type"], size, digest, first and int(first), text

        yield from batches_of(pages(), schema, size=512)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    # The names are tiny and the files are not: a fixed number keeps them from being merged into one task.
    return files.repartition(max(1, files.count())).mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records as read back."""
    folder = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
