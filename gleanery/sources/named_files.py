"""Read the files listed in a DataFrame. Executors open them through Arrow, so the paths are never collected.

Use this for input that Spark's built-in readers cannot handle: hidden files and arbitrarily long lists of paths.
"""

import os
import re
from collections.abc import Iterator
from io import BufferedReader
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, make_valid_utf8, sequence

import gleanery
from gleanery import settings
from gleanery.operators.staging import task_count

_BATCH_BYTES = 2**23
_BATCH_LINES = 10_000

# Pickle functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(gleanery)


def read_whole_files(files: DataFrame, path_column: str) -> DataFrame:
    """Add the UTF-8 `content` of the file whose path or URI is in `path_column`, or null if there is no such file."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, location in enumerate(batch[path_column].to_pylist(), 1):
                contents.append(_read_bytes(location))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                    yield batch[files_read - len(contents) : files_read].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = files.withColumn("content", lit(None).cast("binary")).schema
    repartitioned = files.repartition(task_count(files.sparkSession), path_column)
    return repartitioned.mapInArrow(read_partition, schema).withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def read_lines(files: DataFrame) -> DataFrame:
    """Read files (`source_file`, `uri`, `length`) in splits. Return `source_file`, `split`, `position` and `line`."""
    split_bytes = settings.WHOLE_FILE_BYTES.get(files.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_split in (
            file_split for batch in batches for file_split in batch.to_pylist()
        ):
            numbered_lines = enumerate(
                _read_split_lines(
                    file_split.pop("uri"),
                    file_split["split"],
                    file_split["split"] + split_bytes,
                )
            )
            while lines := list(islice(numbered_lines, _BATCH_LINES)):
                yield pa.RecordBatch.from_pylist(
                    [
                        {**file_split, "position": position, "line": line}
                        for position, line in lines
                    ]
                )

    split_offsets = explode(
        sequence(lit(0), col("length") - 1, lit(split_bytes))
    ).alias("split")
    splits = files.select("source_file", "uri", split_offsets).repartition(
        task_count(files.sparkSession), "uri", "split"
    )
    lines = splits.mapInArrow(
        read_partition, "source_file string, split bigint, position bigint, line binary"
    )
    return lines.withColumn("line", make_valid_utf8(col("line").cast("string")))


def _read_bytes(location: str) -> bytes | None:
    filesystem, path = _resolve_filesystem(location)
    if filesystem.get_file_info(path).type != FileType.File:
        return None
    with filesystem.open_input_file(path) as file:
        return file.read()


def _read_split_lines(location: str, start: int, stop: int) -> Iterator[bytes]:
    filesystem, path = _resolve_filesystem(location)
    with BufferedReader(filesystem.open_input_file(path), _BATCH_BYTES) as file:
        if start:
            file.seek(start - 1)
            start += len(file.readline()) - 1
        while start < stop and (line := file.readline()):
            start += len(line)
            yield line.removesuffix(b"\n")


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if file_scheme_match := re.match(r"(?i)file:(//(localhost)?(?=/))?", location):
        return LocalFileSystem(), unquote(location[file_scheme_match.end() :])
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]+://", location):
        return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return LocalFileSystem(), os.path.abspath(location)
