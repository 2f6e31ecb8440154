"""Write web pages to WARC archives and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore
reports every candidate record offset along with its successor offsets, and only the chain starting at byte 0 is
treated as valid. Archives can be on any shared filesystem that both Spark and Arrow support.
"""

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from fleet_telemetry.llm.common import read_table, utf8
from fleet_telemetry.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    InvalidRecordError,
    format_record,
    read_records,
    sha1_base32,
    skip_record,
)
from fleet_telemetry.operators.joins import join_lookup, salted_join
from fleet_telemetry.settings import get_shuffle_partitions
from fleet_telemetry.sources.scratch import materialize, scratch_path

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "size": pa.int64(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "target": pa.int64(),
    }
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(path, safe=":/@") if re.match(r"\w+:/", path) else path
    )


def _open(file: str) -> BinaryIO:
    fs, path = _resolve_filesystem(file)
    return io.BufferedReader(fs.open_input_file(path), 2**20)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    gzipped: bool = True,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> int:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the record count.

    ``output_dir`` must be empty. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest
    page id is written as a response and the others as revisits of it. Duplicate rows with that id are all responses.
    Null html becomes an empty payload, a null id or URL omits the header field, and other columns are ignored. Each
    task writes a hidden temporary file and renames it on completion, so task retries are idempotent.
    """
    fs, root = _resolve_filesystem(output_dir)
    if fs.get_file_info(FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{output_dir} is not empty")
    fs.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        task_context = TaskContext.get()
        record_count = 0
        if first_row := next(rows, None):
            file_name = f"part-{task_context.partitionId():06d}.warc" + ".gz" * gzipped
            temp_path = f"{root}/.{file_name}.{task_context.taskAttemptId()}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as archive:
                for record_count, row in enumerate(chain([first_row], rows), 1):
                    record = format_record(*row, date)
                    archive.write(
                        gzip.compress(record, compresslevel=1, mtime=0)
                        if gzipped
                        else record
                    )
            fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"records": [record_count]})

    hashed = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn(
        "content", sha2("payload", 256)
    )
    duplicates = (
        hashed.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    original_page_id = when(
        ~col("original").eqNullSafe(col("page_id")), col("original")
    ).alias("revisits")
    records = join_lookup(hashed, duplicates, ["content"]).select(
        "page_id", "url", "payload", original_page_id
    )
    return (
        records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def find_candidate_records(files: DataFrame, split_bytes: int) -> DataFrame:
    """Find every ``offset`` in ``files`` (``file``, ``size``) that parses as a record, including false positives.

    ``successor`` is the record's end offset. ``target`` is where the chain of successors exits the split or breaks.
    """

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, size, split_start in _iter_rows(batches):
            gzipped, end_offsets = file.endswith(".gz"), {}
            magic = GZIP_MAGIC if gzipped else PLAIN_MAGIC
            with _open(file) as stream:
                stream.seek(split_start)
                for match in re.finditer(
                    re.escape(magic), stream.read(split_bytes + len(magic) - 1)
                ):
                    stream.seek(offset := split_start + match.start())
                    with suppress(InvalidRecordError):
                        skip_record(stream, size, gzipped)
                        end_offsets[offset] = stream.tell()
            if end_offsets:
                offsets, successors = np.array(list(end_offsets.items())).T
                columns = [
                    [file] * len(end_offsets),
                    [size] * len(end_offsets),
                    offsets,
                    successors,
                    _find_split_exits(offsets, successors),
                ]
                yield pa.record_batch(columns, schema=_CANDIDATE_SCHEMA)

    splits = files.selectExpr(
        "file", "size", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start"
    )
    repartitioned = splits.repartition(
        get_shuffle_partitions(files.sparkSession), "file", "start"
    )
    return repartitioned.mapInArrow(scan_splits, from_arrow_schema(_CANDIDATE_SCHEMA))


def _find_split_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find each candidate's first successor that is not a candidate in the same split."""
    next_idx = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    while (last_idx != last_idx[last_idx]).any():
        last_idx = last_idx[last_idx]
    return successors[last_idx]


def find_split_entry_offsets(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``file``, ``size`` and each ``offset`` where the record chain from byte 0 enters a split or breaks.

    Uses pointer jumping: each iteration marks the targets of the offsets reached so far and doubles every pointer's
    distance. A file with n splits takes about log2(n) iterations, each over a few rows per split.
    """
    key_cols = ["file", "size", "offset"]
    targets = candidates.selectExpr("file", "size", "target AS offset").where(
        "offset < size"
    )
    nodes = targets.union(files.selectExpr("file", "size", "0L")).distinct()
    nodes = materialize(
        nodes.join(candidates, key_cols, "left").selectExpr(
            *key_cols, "target", "offset = 0 AS reached"
        )
    )
    while not nodes.where("offset = 0 AND target < size").isEmpty():
        marked = nodes.where("reached AND target < size").selectExpr(
            "file", "target AS offset", "true AS marked"
        )
        next_hops = nodes.selectExpr("file", "offset AS target", "target AS further")
        jumps = (
            nodes.where("target < size")
            .join(next_hops, ["file", "target"])
            .select("file", "offset", "further")
        )
        joined = nodes.join(marked, ["file", "offset"], "left").join(
            jumps, ["file", "offset"], "left"
        )
        nodes = materialize(
            joined.selectExpr(
                *key_cols, "further AS target", "reached OR marked <=> true AS reached"
            )
        )
    return nodes.where("reached").select(*key_cols)


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 4 * 2**20
) -> DataFrame:
    """Read all WARC records from a directory, file or glob into a DataFrame with ``RECORD_SCHEMA``.

    Files named ``*.gz`` contain one gzip member per record. ``payload`` excludes HTTP headers, and ``payload_digest``
    is computed from it. Records embedded in a payload are not returned. If a file's record chain breaks, one row of
    type ``damaged`` gives the offset from which the file is unreliable. Empty files and directories yield no rows.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, size, entry_offset in _iter_rows(batches):
            rows = []
            split_end = min(size, (entry_offset // split_bytes + 1) * split_bytes)
            # A corrupt record later in the split has its own entry offset and is reported there.
            with _open(file) as stream, suppress(InvalidRecordError):
                stream.seek(entry_offset)
                while (offset := stream.tell()) < split_end:
                    for fields, payload in read_records(
                        stream, size, file.endswith(".gz")
                    ):
                        rows.append(
                            (
                                file,
                                offset,
                                fields.get("warc-type"),
                                fields,
                                payload,
                                sha1_base32(payload),
                            )
                        )
            rows = rows or [(file, entry_offset, "damaged", {}, None, None)]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(RECORD_SCHEMA))
            )

    listing = spark.read.format("binaryFile").load(path)
    files = listing.selectExpr("path AS file", "length AS size").where("size > 0")
    entries = find_split_entry_offsets(
        files, materialize(find_candidate_records(files, split_bytes))
    )
    return entries.repartition(
        get_shuffle_partitions(spark), "file", "offset"
    ).mapInArrow(read_splits, from_arrow_schema(RECORD_SCHEMA))


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    A revisit gets the size, digest and page id of the response it references, or nulls if that response is missing.
    """
    index = materialize(
        records.selectExpr(
            "try_cast(fields['warc-page-id'] AS long) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
            "record_type",
            "fields[if(record_type = 'revisit', 'warc-refers-to', 'warc-record-id')] AS original",
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = index.where(~is_revisit)
    originals = (
        non_revisits.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = index.where(is_revisit).select("page_id", "record_type", "original")
    return non_revisits.unionByName(
        salted_join(revisits, originals, ["original"]), allowMissingColumns=True
    ).drop("original")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the archives back and index their records."""
    output_dir = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return build_page_index(read_warc(spark, output_dir))
