"""Convert legacy ARC crawls to WARC with payload deduplication, and read WARC files.

Tasks stream whole files, holding one record in memory at a time. Only a digest index is
shuffled to decide which captures become revisits; payloads are never shuffled.
"""

import hashlib
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from moneytrail.llm import archive_formats as formats
from moneytrail.llm.corpus import working_tables
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.files import make_dirs
from moneytrail.storage.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 4 << 20

_INDEX_SCHEMA = """
    file string, ordinal long, record_id string, url string, date string, http_headers string,
    payload_bytes long, payload_sha256 binary
"""
_MANIFEST_SCHEMA = "arc_file string, warc_file string, responses long, revisits long, resources long, damage string"
_RECORDS_SCHEMA = """
    file string, record_id string, record_type string, url string, date string, payload_digest string,
    refers_to string, intact boolean, http_headers string, payload_bytes long, payload binary
"""


def convert_arc_files(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    prefer: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file to ``.warc.gz`` and return a manifest with one row per file.

    Version blocks become ``warcinfo`` records, HTTP captures ``response`` records, and other captures
    ``resource`` records. HTTP payloads of at least ``min_revisit_bytes`` (including empty ones, by default)
    are deduplicated: one capture stays a response, and the rest become ``revisit`` records that refer to it
    and keep their own HTTP headers. The response is the capture with the largest ``prefer``, an expression
    over ``url``, ``date`` and ``http_headers`` that defaults to favoring the earliest date. Nulls rank last,
    and ties go to the first file and record.

    Record ids are derived from the file, position and header, so reruns produce byte-identical output.
    Unparseable dates default to the Unix epoch. A corrupt file is converted up to the first error, which
    is reported in the ``damage`` column. The manifest is empty if the folder has no ARC files.
    """
    prefer = (
        -F.regexp_replace("date", r"\D", "").cast("long") if prefer is None else prefer
    )
    with working_tables(spark) as scratch:
        files = _list_files(spark, arc_folder, "*.{arc,arc.gz}")
        index = scratch.save(
            _flat_map_rows(files.select("file"), _index_captures, _INDEX_SCHEMA)
        )
        eligible = index.where(F.col("payload_bytes") >= min_revisit_bytes).select(
            "payload_sha256",
            F.struct(prefer.alias("value")).alias("preference"),
            F.struct("file", "ordinal", "record_id", "url", "date").alias("capture"),
        )
        stats = eligible.groupBy("payload_sha256").agg(
            F.max("preference").alias("best"), F.count("*").alias("copies")
        )
        duplicates = scratch.save(
            join_lookup(
                eligible, scratch.save(stats.where("copies > 1")), "payload_sha256"
            )
        )
        preferred = duplicates.where(F.col("preference") == F.col("best"))
        originals = scratch.save(
            preferred.groupBy("payload_sha256").agg(F.min("capture").alias("original"))
        )
        revisits = (
            join_lookup(duplicates, originals, "payload_sha256")
            .where(F.col("capture") != F.col("original"))
            .groupBy(F.col("capture.file").alias("file"))
            .agg(
                F.collect_list(F.struct("capture.ordinal", "original")).alias(
                    "revisits"
                )
            )
        )
        # Each row is small but represents a whole file, so base the partition count on total file size.
        total_bytes = files.agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK
        )
        files_to_convert = (
            files.select("file")
            .join(revisits, "file", "left")
            .repartition(num_partitions)
        )
        convert = partial(
            _convert_file, folder=make_dirs(spark, warc_folder), level=compression_level
        )
        return materialize(_flat_map_rows(files_to_convert, convert, _MANIFEST_SCHEMA))


def read_warc_files(
    spark: SparkSession, folder: str, payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, one row per record. Fails on a corrupt file.

    ``intact`` is true if the record's declared SHA-1 digests match its stored bytes.
    ``payload_bytes`` is the stored payload size, so it is 0 for a revisit. If ``payloads`` is false,
    the ``payload`` column is null.
    """
    files = _list_files(spark, folder, "*.{warc,warc.gz}").select("file")
    return _flat_map_rows(
        files, partial(_read_records, payloads=payloads), _RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to, or null if none."""
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    return join_lookup(records.drop("original"), originals, "refers_to", "left")


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List file URIs and lengths, partitioned according to file size, without reading any content."""
    listing = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return listing.select(F.col("_metadata.file_path").alias("file"), "length")


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over ``df``, passing columns as keyword arguments and emitting size-bounded batches."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            scalar.as_py() for batch in batches for scalar in batch.to_struct_array()
        )
        rows, batch_bytes = [], 0
        for row in (row for input_row in input_rows for row in func(**input_row)):
            rows.append(row)
            batch_bytes += sum(
                len(value) for value in row if isinstance(value, bytes | str)
            )
            if batch_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(map_batches, schema)


def _enumerate_arc_records(
    file: str, errors: list[str]
) -> Iterator[tuple[int, str, formats.ArcRecord]]:
    """Yield (ordinal, WARC record id, record) from an ARC file. On corruption, append to ``errors`` and stop."""
    with formats.open_archive(file) as stream:
        try:
            for ordinal, record in enumerate(formats.read_arc(stream)):
                record_uuid = uuid.uuid5(
                    uuid.NAMESPACE_URL, f"{file}#{ordinal} {record.url} {record.date}"
                )
                yield ordinal, f"<{record_uuid.urn}>", record
        except formats.CORRUPTION_ERRORS as error:
            errors.append(str(error))


def _index_captures(file: str) -> Iterator[tuple]:
    for ordinal, record_id, record in _enumerate_arc_records(file, []):
        headers, payload = formats.split_http(record.block)
        if headers:
            # Deduplicate by SHA-256, since files with colliding SHA-1 digests do exist on the web.
            content = (
                headers.decode("latin-1"),
                len(payload),
                hashlib.sha256(payload).digest(),
            )
            yield file, ordinal, record_id, record.url, record.date, *content


def _convert_file(
    file: str, revisits: list[dict] | None, folder: str, level: int
) -> Iterator[tuple]:
    originals = {revisit["ordinal"]: revisit["original"] for revisit in revisits or []}
    stem = unquote(file.rpartition("/")[2]).removesuffix(".gz").removesuffix(".arc")
    name = f"{stem}-{hashlib.sha256(file.encode()).hexdigest()[:12]}.warc.gz"
    counts, errors, warcinfo_id = Counter(), [], None
    with formats.create_archive(folder, name) as output:
        for ordinal, record_id, record in _enumerate_arc_records(file, errors):
            if record.url.startswith("filedesc://"):
                fields, block = _as_warcinfo(record, name)
                warcinfo_id = record_id
            else:
                fields, block = _as_capture(record, warcinfo_id, originals.get(ordinal))
            counts[fields["WARC-Type"]] += 1
            encoded = formats.build_warc_record(
                {**fields, "WARC-Record-ID": record_id, "WARC-Date": record.date}, block
            )
            # Write each record as a separate gzip member so that replay tools can seek to any record.
            output.write(zlib.compress(encoded, level, wbits=31))
    yield file, f"{folder}/{name}", counts["response"], counts["revisit"], counts[
        "resource"
    ], next(iter(errors), None)


def _as_warcinfo(
    record: formats.ArcRecord, filename: str
) -> tuple[dict[str, str | None], bytes]:
    version = record.block.partition(b"\n")[0].strip()
    block = b"format: WARC File Format 1.1\r\nsource: %b\r\narc-version: %b\r\n" % (
        record.url.encode(),
        version,
    )
    return {
        "WARC-Type": "warcinfo",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }, block


def _as_capture(
    record: formats.ArcRecord, warcinfo_id: str, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    headers, payload = formats.split_http(record.block)
    content_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": "revisit" if original else "response" if headers else "resource",
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.ip in ("0.0.0.0", "-") else record.ip,
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": formats.warc_sha1_digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if headers else content_type
        ),
    }
    if not original:
        return fields, record.block
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields | revisit_fields, headers


def _read_records(file: str, payloads: bool) -> Iterator[tuple]:
    keys = (
        "warc-record-id",
        "warc-type",
        "warc-target-uri",
        "warc-date",
        "warc-payload-digest",
        "warc-refers-to",
    )
    with formats.open_archive(file) as stream:
        for warc_header, block in formats.read_warc(stream):
            is_http = warc_header.get("content-type", "").startswith("application/http")
            headers, payload = formats.split_http(block) if is_http else (b"", block)
            checks = [(warc_header.get("warc-block-digest", ""), block)]
            if warc_header.get("warc-type") != "revisit":
                checks.append((warc_header.get("warc-payload-digest", ""), payload))
            intact = all(
                digest == formats.warc_sha1_digest(data)
                for digest, data in checks
                if digest.startswith("sha1:")
            )
            content = (
                headers.decode("latin-1"),
                len(payload),
                payload if payloads else None,
            )
            yield file, *map(warc_header.get, keys), intact, *content
