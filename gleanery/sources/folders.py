"""Read folders of UTF-8 text files as DataFrames of `source_file` (the file name), `uri` and `content`."""

from collections.abc import Iterator, Sequence
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    substring,
    substring_index,
)

from gleanery import settings
from gleanery.functions.urls import percent_decode
from gleanery.operators.staging import (
    scanned_bytes,
    repartition_small_input,
    task_count,
)
from gleanery.sources import named_files
from gleanery.sources.storage import Folder, escape_glob, scratch_folder

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_SCHEMA = pa.schema(
    {"source_file": pa.string(), "uri": pa.string(), "length": pa.int64()}
)
_HIDDEN_FILE_PREFIXES = ("_", ".")
_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 16 * 2**20
# Non-alphanumeric characters that need no percent-encoding in a URI path (RFC 3986).
_URI_SAFE_CHARS = "!$&'()*+,;=:@"
# Hadoop's default local file system looks up a checksum file for each file, which fails if the name contains a colon.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class FileListing:
    """A non-recursive listing of a folder's hidden files ending in `suffix`. `with_empty` also includes empty files.

    `files` holds their `source_file`, `uri` and `length`. The listing is fetched in chunks, and every chunk after the
    first is spilled to shared storage, so the DataFrame's size is not limited by any process's memory.
    """

    def __init__(
        self, spark: SparkSession, path: str, suffix: str, with_empty: bool = False
    ):
        self.folder = Folder(spark, path)
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no folder {path}")
        self.count, self.has_hidden = 0, False
        chunks = self._chunks(
            suffix, with_empty, settings.LISTING_CHUNK_FILES.get(spark)
        )
        self.files = spark.createDataFrame(next(chunks, _LISTING_SCHEMA.empty_table()))
        spill_path = None
        for chunk in chunks:
            spill_path = spill_path or scratch_folder(spark, "listing")
            spark.createDataFrame(chunk).write.parquet(spill_path, mode="append")
        if spill_path:
            self.files = self.files.union(spark.read.parquet(spill_path))

    def _chunks(
        self, suffix: str, with_empty: bool, chunk_size: int
    ) -> Iterator[pa.Table]:
        base_uri = self.folder.uri
        hidden_prefixes = "".join(_HIDDEN_FILE_PREFIXES)
        for entries in self.folder.listing(
            chunk_size, f"[!{hidden_prefixes}]*", with_empty
        ):
            if matching_entries := [
                entry for entry in entries if entry[0].endswith(suffix)
            ]:
                names, lengths = zip(*matching_entries)
                self.count += len(names)
                self.has_hidden |= any(
                    name.startswith(_HIDDEN_FILE_PREFIXES) for name in names
                )
                uris = [f"{base_uri}/{quote(name, _URI_SAFE_CHARS)}" for name in names]
                yield pa.table([names, uris, lengths], _LISTING_SCHEMA)


class TextFolder:
    """A reader for the files directly inside a folder whose names end in `suffix` (case-sensitive).

    `files` holds their `source_file`, `uri` and `length`, from Spark's file scan. Spark's readers skip empty files
    and names that start with '_' or '.', so a `FileListing` adds those for jobs that must account for every file.
    """

    def __init__(self, spark: SparkSession, path: str, suffix: str):
        self.spark = spark
        self._path = escape_glob(path)
        self._options = _scan_options(suffix)
        self._skipped = FileListing(spark, path, suffix, with_empty=True)
        scan = spark.read.load(self._path, "binaryFile", **self._options)
        self._scan = self._visible(scan).coalesce(_target_partition_count(scan))
        self.files = self._scan.select(*_LISTING_SCHEMA.names).union(
            self._skipped.files
        )

    @property
    def count(self) -> int:
        return self._figures["files"]

    @property
    def largest(self) -> int:
        """The size of the largest file in bytes, or 0 if there are no files."""
        return self._figures["largest"] or 0

    @cached_property
    def _figures(self) -> Row:
        return self.files.agg(
            F.count("*").alias("files"), F.max("length").alias("largest")
        ).first()

    def names(self) -> DataFrame:
        """Return the `source_file` and `uri` of every file."""
        return self.files.select("source_file", "uri")

    def texts(self, max_bytes: int | None = None) -> DataFrame:
        """Read the full content of each file, skipping files larger than `max_bytes` if it is set."""
        within_limit = lit(True) if max_bytes is None else col("length") <= max_bytes
        empty_files = self._skipped.files.where(~_is_hidden()).select(
            "source_file", "uri", lit("")
        )
        texts = _decode_content(self._scan.where(within_limit)).union(empty_files)
        if self._skipped.has_hidden:
            texts = texts.union(
                read_whole_texts(self._skipped.files.where(_is_hidden() & within_limit))
            )
        return repartition_small_input(texts, "source_file")

    def lines_above(self, max_bytes: int) -> DataFrame:
        """Read the lines of files larger than `max_bytes`, with the same schema as `read_lines`."""
        scan = self.spark.read.load(self._path, "text", lineSep="\n", **self._options)
        lines = _with_line_positions(
            self._visible(scan.where(col("_metadata.file_size") > max_bytes))
        )
        if self._skipped.has_hidden:
            large_hidden_files = self._skipped.files.where(
                _is_hidden() & (col("length") > max_bytes)
            )
            return lines.union(named_files.read_lines(large_hidden_files))
        return lines

    def _visible(self, scan: DataFrame) -> DataFrame:
        # Spark does read names like '_a=b'. The listing includes them too, so filter them out to avoid duplicates.
        return _filter_direct_children(
            scan.where(~_is_hidden("_metadata.file_name")), self._skipped.folder
        )


def list_hidden_files(spark: SparkSession, path: str, suffix: str) -> FileListing:
    """List the files that Spark skips because their names start with '_' or '.'."""
    return FileListing(spark, path, suffix)


def read_whole_texts(files: DataFrame) -> DataFrame:
    """Return `source_file`, `uri` and `content` for listed files that Spark's readers would skip."""
    return named_files.read_whole_files(files.select("source_file", "uri"), "uri")


def stream_texts(
    spark: SparkSession, path: str, suffix: str, max_bytes: int, files_per_batch: int
) -> DataFrame:
    """Stream the non-empty, non-hidden files that land in a folder. `content` is null for files over `max_bytes`."""
    options = {**_scan_options(suffix), **stream_options(files_per_batch)}
    scan = spark.readStream.load(
        escape_glob(path), "binaryFile", _FILE_SCHEMA, **options
    )
    files = _filter_direct_children(scan, Folder(spark, path))
    large_files = files.where(col("length") > max_bytes).select("source_file", "uri")
    return _decode_content(files.where(col("length") <= max_bytes)).unionByName(
        large_files, allowMissingColumns=True
    )


def stream_options(files_per_batch: int) -> dict:
    """Return file stream options. The default `maxFileAge` would skip files over a week older than the newest seen."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


def read_lines(spark: SparkSession, path: str, uris: Sequence[str]) -> DataFrame:
    """Read the LF-terminated lines of the given files in a folder, in parallel splits.

    Returns `source_file`, `split`, `position` and `line`. Sort by `split`, then `position`, to restore line order.
    """
    scan = spark.read.load(escape_glob(path), "text", lineSep="\n", **_scan_options(""))
    names = [uri.rpartition("/")[2] for uri in uris]
    return _with_line_positions(
        _filter_direct_children(
            scan.where(col("_metadata.file_name").isin(names)), Folder(spark, path)
        )
    )


def _target_partition_count(scan: DataFrame) -> int:
    """Return the partition count for a scan. Spark's 4 MB open cost would give a task and part file per 32 files."""
    by_files = len(scan._jdf.inputFiles()) // _FILES_PER_TASK
    by_bytes = scanned_bytes(scan) // _BYTES_PER_TASK
    return max(task_count(scan.sparkSession), by_files, by_bytes)


def _with_line_positions(lines: DataFrame) -> DataFrame:
    return lines.select(
        "source_file",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        make_valid_utf8("value").alias("line"),
    )


def _scan_options(suffix: str) -> dict:
    # Recursive lookup disables partition discovery for subfolders with names like 'year=2025'.
    return {
        "pathGlobFilter": f"*{escape_glob(suffix)}",
        "recursiveFileLookup": True,
        **_NO_LOCAL_CHECKSUMS,
    }


def _is_hidden(name_column: str = "source_file") -> Column:
    return substring(name_column, 1, 1).isin(*_HIDDEN_FILE_PREFIXES)


def _filter_direct_children(scan: DataFrame, folder: Folder) -> DataFrame:
    uri = col("_metadata.file_path")
    direct_child_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{folder.depth + 1}}}\z"
    file_name = percent_decode(substring_index(uri, "/", -1))
    file_columns = {
        "source_file": file_name,
        "uri": regexp_replace(uri, r"\Afile:/+", "file:///"),
    }
    return scan.where(uri.rlike(direct_child_pattern)).withColumns(file_columns)


def _decode_content(files: DataFrame) -> DataFrame:
    return files.select(
        "source_file",
        "uri",
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )
