"""Read and write WARC archives, deduplicating payloads with revisit records.

Tasks stream files through PyArrow, so the folder can be on a shared mount, HDFS, S3 or GCS.
Each task attempt writes uniquely named files, and only those from successful attempts are
committed to the manifest. Orphaned files from a lost executor are therefore never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.batches import SLICE_BYTES, iter_slices
from tastegrid.llm.columns import or_empty
from tastegrid.llm.warc_format import encode_capture, read_records
from tastegrid.operators.skew_join import skew_join
from tastegrid.session import get_shuffle_partitions
from tastegrid.sources.files import FileSystemPath
from tastegrid.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
FILE_BYTES = 256 << 20
# Placeholders for required WARC fields that a page may be missing.
UNKNOWN_URL = "about:invalid"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_MANIFEST = "manifest.parquet"
_RECORD_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, record_id string, "
    "refers_to long, payload_digest string, payload_bytes long, payload binary, "
    "file string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    time: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one record per row to ``.warc.gz`` files in a new folder; return its ``list_archives``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a ``response``, and pages with higher ids become ``revisit`` records referring to it.
    Pages with a null id or the same id as the response are also responses. A null ``html`` is an
    empty payload, and payloads are never truncated. URLs are percent-encoded. Other columns are
    ignored.

    Args:
        time: the capture timestamp column. A missing timestamp or URL is written as
            ``UNKNOWN_DATE`` or ``UNKNOWN_URL``.
        file_bytes: the size at which a task rolls over to a new file.
        level: the gzip compression level.

    Raises:
        FileExistsError: if the folder already has archives.
    """
    spark = pages.sparkSession
    if FileSystemPath(spark, f"{folder}/{_MANIFEST}").exists():
        raise FileExistsError(f"{folder} already has archives")

    payload = or_empty(html).cast("binary")
    captures = pages.select(
        F.col(key).cast("long").alias("id"),
        F.coalesce(
            F.nullif(F.make_valid_utf8(url), F.lit("")), F.lit(UNKNOWN_URL)
        ).alias("url"),
        _warc_date(F.col(time) if time else F.lit(None)).alias("date"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    dedup_candidates = captures.where(
        F.octet_length("payload") >= min_revisit_bytes
    ).dropna(subset="id")
    original = F.when(F.count("*") > 1, F.min(F.struct("id", "url", "date"))).alias(
        "original"
    )
    originals = materialize(
        dedup_candidates.groupBy("digest").agg(original).dropna(), "originals"
    )
    records = skew_join(captures, originals, "digest", "left").withColumn(
        "original", F.when(F.col("original.id") < F.col("id"), F.col("original"))
    )

    write_partition = partial(
        _write_files, FileSystemPath(spark, folder).uri(), file_bytes, level
    )
    manifest = records.mapInArrow(
        write_partition, "name string, records long, bytes long"
    )
    materialize(manifest, "files").write.parquet(f"{folder}/{_MANIFEST}")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file`` URI, ``records`` and ``bytes`` of each archive from ``write_archives``."""
    file_uri = F.concat(F.lit(f"{FileSystemPath(spark, folder).uri()}/"), "name").alias(
        "file"
    )
    return spark.read.parquet(f"{folder}/{_MANIFEST}").select(
        file_uri, "records", "bytes"
    )


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the archive URIs in the ``file`` column.

    Each row has ``page_id``, ``url``, ``captured_at``, ``record_type``, ``record_id``,
    ``refers_to`` (a revisit's original page), ``file``, ``offset`` and ``length``.
    ``payload_digest`` (hex SHA-256) and ``payload_bytes`` describe the full payload: they are
    computed for a response and read from the headers for a revisit. Missing fields are null.
    A corrupt archive fails the job with an error giving the file and byte offset.

    Args:
        payloads: whether to return each response's ``payload``; not needed to build an index.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_partition = partial(_read_files, to_arrow_schema(schema), payloads)
    files = files.select("file").dropna()
    num_partitions = max(
        min(files.count(), get_shuffle_partitions(files.sparkSession)), 1
    )
    records = files.repartitionByRange(num_partitions, "file").mapInArrow(
        read_partition, schema
    )
    records = records.withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp")
    )
    return records if payloads else records.drop("payload")


def _warc_date(time: Column) -> Column:
    epoch_seconds = F.unix_seconds(time.cast("timestamp"))
    utc_timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=epoch_seconds
    )
    date = F.concat(F.translate(utc_timestamp.cast("string"), " ", "T"), F.lit("Z"))
    return F.coalesce(date, F.lit(UNKNOWN_DATE))


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def _write_files(
    address: str, file_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(address)
    chunks = (
        batch[rows].to_pylist()
        for batch in batches
        for rows in iter_slices(batch["payload"])
    )
    members = (
        encode_capture(capture, level) for capture in chain.from_iterable(chunks)
    )
    for first_member in members:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        num_records = 0
        bytes_written = 0
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{file_name}", None, SLICE_BYTES
        ) as stream:
            for member in chain([first_member], members):
                num_records, bytes_written = (
                    num_records + 1,
                    bytes_written + stream.write(member),
                )
                if bytes_written >= file_bytes:
                    break
        yield pa.record_batch(
            {"name": [file_name], "records": [num_records], "bytes": [bytes_written]}
        )


def _read_captures(file: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(file)
    with filesystem.open_input_stream(path, None, SLICE_BYTES) as stream:
        captures = (record.capture() for record in read_records(stream, file))
        yield from (capture | {"file": file} for capture in captures if capture)


def _read_files(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = chain.from_iterable(batch["file"].to_pylist() for batch in batches)
    rows, batch_bytes = [], 0
    for capture in chain.from_iterable(map(_read_captures, files)):
        batch_bytes += capture["length"] + len(capture["payload"] or b"")
        rows.append(capture if payloads else capture | {"payload": None})
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
