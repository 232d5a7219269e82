"""Parse CSV files with unknown and mixed layouts into records of cells.

The unit of work is a *chunk*: a sequence of complete records with the columns `source_file`, `delimiter`,
`header` (the cells of the file's first record), `records_before` and `content`. A small file is a
single chunk. A large file is split into many, so that no task has to load or parse all of it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from gleanery import settings
from gleanery.functions import delimited
from gleanery.functions.expressions import is_true
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import (
    previous_non_null_row,
    with_running_aggregates,
    total,
)
from gleanery.operators.staging import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_small_input,
)
from gleanery.sources import named_files
from gleanery.sources.folders import (
    TextFolder,
    read_lines,
    stream_texts,
    read_whole_texts,
)

_BLOCK_LINES = 10_000
_CHUNK_COLUMNS = ("source_file", "delimiter", "header", "records_before", "content")


def files_to_chunks(files: DataFrame) -> DataFrame:
    """Convert each row of `source_file` and `content` to a single chunk. Other columns are preserved."""
    return (
        files.withColumn("content", delimited.strip_bom(col("content")))
        .withColumn(
            "delimiter", delimited.sniff_delimiter(delimited.first_line(col("content")))
        )
        .withColumns(
            {"header": _parse_header(), "records_before": lit(0).cast("bigint")}
        )
    )


def read_folder_chunks(
    folder: TextFolder, block_lines: int = _BLOCK_LINES
) -> DataFrame:
    """Read all files in a folder as chunks. Large files are split into chunks of about `block_lines` lines."""
    whole_file_bytes = settings.WHOLE_FILE_BYTES.get(folder.spark)
    lines = (
        folder.lines_above(whole_file_bytes)
        if folder.largest > whole_file_bytes
        else None
    )
    return _build_chunks(folder.texts(whole_file_bytes), [lines], block_lines)


def stream_files(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the .csv files that land in a folder. Read each micro-batch with `read_batch_chunks`.

    Every trigger produces a micro-batch, even if empty, so the caller can check for hidden files that Spark skips.
    """
    files = stream_texts(
        spark, path, ".csv", settings.WHOLE_FILE_BYTES.get(spark), files_per_batch
    )
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return files.unionByName(
        heartbeat.where("value < 0").select(), allowMissingColumns=True
    )


def read_batch_chunks(
    batch_df: DataFrame, path: str, hidden_files: DataFrame | None
) -> DataFrame | None:
    """Read a `stream_files` micro-batch and any `hidden_files` as chunks. Return None if there are no files."""
    spark = batch_df.sparkSession
    large_uris = collect_list(when(isnull("content"), col("uri")))
    files, metrics = checkpoint_with_metrics(
        batch_df, count=count("*"), large=large_uris
    )
    small_files = files.where("content is not null")
    large_file_lines = [
        read_lines(spark, path, metrics["large"]) if metrics["large"] else None
    ]
    if hidden_files is not None:
        is_large = col("length") > settings.WHOLE_FILE_BYTES.get(spark)
        small_files = small_files.union(read_whole_texts(hidden_files.where(~is_large)))
        large_file_lines.append(
            None
            if hidden_files.where(is_large).isEmpty()
            else named_files.read_lines(hidden_files.where(is_large))
        )
    elif not metrics["count"]:
        return None
    return _build_chunks(small_files, large_file_lines, _BLOCK_LINES)


def parse_data_records(chunks: DataFrame, *columns: str) -> DataFrame:
    """Parse every record after the header into `source_file`, a 1-based `row_no`, the given columns and `cells`."""
    delimiter = col("delimiter")
    exploded_records = posexplode(
        delimited.split_records(col("content"), delimiter)
    ).alias("index", "record")
    records = (
        chunks.select(
            "source_file", "delimiter", "records_before", *columns, exploded_records
        )
        .withColumn("row_no", col("records_before") + col("index"))
        .where("row_no > 0")
    )
    cells = delimited.split_cells(col("record"), delimiter).alias("cells")
    return repartition_small_input(records, "source_file", "row_no").select(
        "source_file", "row_no", *columns, cells
    )


def _build_chunks(
    small_files: DataFrame,
    large_file_lines: Sequence[DataFrame | None],
    block_lines: int,
) -> DataFrame:
    chunks = files_to_chunks(small_files).select(*_CHUNK_COLUMNS)
    if line_dfs := [df for df in large_file_lines if df is not None]:
        return chunks.unionByName(
            _chunks_from_lines(reduce(DataFrame.union, line_dfs), block_lines)
        )
    return chunks


def _parse_header() -> Column:
    delimiter = col("delimiter")
    return delimited.split_cells(
        delimited.first_record(col("content"), delimiter), delimiter
    )


def _chunks_from_lines(lines: DataFrame, block_lines: int) -> DataFrame:
    """Group lines into blocks, then merge each block that starts inside a quoted cell into the previous one."""
    file_key, block_key = ["source_file"], ["block"]
    block_id = struct("split", floor(col("position") / block_lines).alias("number"))
    blocks = checkpoint(
        lines.withColumn("content", concat("line", lit("\n")))
        .groupBy("source_file", block_id.alias("block"))
        .agg(_concat_content("position"))
    )
    detected_delimiter = delimited.sniff_delimiter(delimited.first_line(col("content")))
    delimiters = (
        blocks.where("block.split = 0")
        .groupBy(*file_key)
        .agg(min_by(detected_delimiter, "block").alias("delimiter"))
    )
    blocks = lookup_join(blocks, delimiters, file_key, spread_by=block_key)

    assigned_blocks = lookup_join(
        blocks, _assign_chunk_numbers(blocks), [*file_key, *block_key], []
    )
    chunks = checkpoint(
        assigned_blocks.groupBy("source_file", "delimiter", "piece").agg(
            _concat_content("block")
        )
    )
    record_count = size(delimited.split_records(col("content"), col("delimiter")))
    chunk_sizes = chunks.select(*file_key, "piece", record_count.alias("records"))
    offsets = with_running_aggregates(
        chunk_sizes, file_key, ["piece"], records_before=total(col("records"))
    )
    chunks_with_offsets = lookup_join(chunks, offsets, [*file_key, "piece"], [])
    headers = chunks_with_offsets.where("records_before = 0 and records > 0").select(
        "source_file", _parse_header().alias("header")
    )
    return lookup_join(
        chunks_with_offsets, headers, file_key, spread_by=["piece"]
    ).select(*_CHUNK_COLUMNS)


def _assign_chunk_numbers(blocks: DataFrame) -> DataFrame:
    """Assign each block a chunk number (the `piece` column) without scanning the file sequentially.

    Each block is scanned twice, assuming it starts outside and then inside quotes. A block either sets, toggles
    or preserves the quote state, and running aggregates over those transitions give the actual state.
    """
    file_key, block_key = ["source_file"], ["block"]
    content = col("content")
    delimiter = col("delimiter")
    transitions = blocks.select(
        *file_key,
        *block_key,
        delimited.ends_inside_quotes(content, delimiter).alias("from_outside"),
        delimited.ends_inside_quotes(concat(lit('"'), content), delimiter).alias(
            "from_inside"
        ),
    )
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flip_counts = with_running_aggregates(
        transitions,
        file_key,
        block_key,
        flips=total((from_outside & ~from_inside).cast("int")),
    )
    has_odd_flips = col("flips") % 2 == 1
    with_anchors = flip_counts.withColumn(
        "anchor", when(from_outside == from_inside, from_outside != has_odd_flips)
    )
    quote_states = with_running_aggregates(
        with_anchors, file_key, block_key, fixed=previous_non_null_row("anchor")
    )
    start_flags = quote_states.select(
        *file_key,
        *block_key,
        (is_true(col("fixed.anchor")) == has_odd_flips).cast("int").alias("outside"),
    )
    start_counts = with_running_aggregates(
        start_flags, file_key, block_key, earlier=total(col("outside"))
    )
    return start_counts.select(
        *file_key, *block_key, (col("earlier") + col("outside")).alias("piece")
    )


def _concat_content(order_by: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_by, "content")))["content"], ""
    ).alias("content")
