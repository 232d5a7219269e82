"""Conform export files of any layout to one all-string schema, and run file-level audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    array_join,
    array_position,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    replace,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from gleanery.functions.delimited import strip_bom
from gleanery.functions.expressions import constant, let
from gleanery.functions.text import match_key, or_empty
from gleanery.operators.groups import with_first_occurrence
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import with_running_aggregates, previous_row
from gleanery.operators.staging import checkpoint, prevent_pushdown
from gleanery.plans.sales.config import CELL_COLUMNS, CleaningConfig
from gleanery.sources.csv_files import parse_data_records, files_to_chunks

_ARRIVAL_ORDER = ["received_at", "source_file"]


def feed(source_file: str = "source_file") -> Column:
    """Extract the feed (source system) from a file name: the prefix before the first '-'."""
    return substring_index(source_file, "-", 1)


def with_header_roles(chunks: DataFrame, config: CleaningConfig) -> DataFrame:
    """Add `roles`: the canonical column of each header cell, null where the header is unknown."""
    header_map = config.lookups.as_map("header")
    if header_map is not None:
        return chunks.withColumn(
            "roles", transform("header", lambda cell: header_map[match_key(cell)])
        )
    cells = (
        chunks.select("header")
        .distinct()
        .select("header", posexplode("header").alias("index", "cell"))
    )
    mapped = config.lookups.attach(
        cells, "header", match_key("cell"), "canonical", spread_by=["header"]
    )
    ordered_roles = sort_array(collect_list(struct("index", "canonical")))["canonical"]
    layouts = mapped.groupBy("header").agg(ordered_roles.alias("roles"))
    return lookup_join(
        chunks, layouts, ["header"], spread_by=["source_file", "records_before"]
    )


def conform_to_schema(chunks: DataFrame, config: CleaningConfig) -> DataFrame:
    """Return `source_file`, `row_no` and the canonical columns as strings, with '' for missing values.

    Unknown columns and extra cells are dropped. If several columns map to the same canonical column,
    the leftmost non-empty value is used.
    """
    # Without `let`, Spark would inline the cell splitting and repeat it for each of the eight columns.
    with_indexes = with_header_roles(chunks, config).withColumn(
        "places", let(col("roles"), _indexes_by_column)
    )
    rows = parse_data_records(with_indexes, "places").withColumn(
        "cells", let(col("cells"), _cells_by_column)
    )
    return rows.selectExpr(
        "source_file",
        "row_no",
        *[f"cells[{index}] as {name}" for index, name in enumerate(CELL_COLUMNS)],
    )


def map_header_cells(files: DataFrame, config: CleaningConfig) -> DataFrame:
    """Map each header cell to its canonical column, flagging it as `repeated` if an earlier cell maps there too."""
    mapped = prevent_pushdown(
        with_header_roles(files_to_chunks(files), config), "header"
    )
    cells = mapped.select(
        "source_file", "roles", posexplode("header").alias("index", "header")
    )
    cell_no = col("index") + 1
    canonical = get("roles", "index")
    return cells.select(
        "source_file",
        cell_no.alias("cell_no"),
        "header",
        match_key("header").alias("match_key"),
        canonical.alias("canonical"),
        (canonical.isNotNull() & (array_position("roles", canonical) < cell_no)).alias(
            "repeated"
        ),
    )


def find_malformed_records(chunks: DataFrame) -> DataFrame:
    """Return records with fewer or more cells than their header, which `conform_to_schema` pads or truncates."""
    records = parse_data_records(
        chunks.withColumn("expected_cells", size("header")), "expected_cells"
    )
    cell_counts = prevent_pushdown(
        records.withColumn("found_cells", size("cells")).drop("cells"), "found_cells"
    )
    problem = when(
        col("found_cells") < col("expected_cells"), "too few cells"
    ).otherwise("too many cells")
    return cell_counts.where("not found_cells <=> expected_cells").withColumn(
        "problem", problem
    )


def detect_layout_drift(files: DataFrame, config: CleaningConfig) -> DataFrame:
    """Return files whose delimiter or headers differ from the previous file in the same feed."""
    mapped = prevent_pushdown(
        with_header_roles(files_to_chunks(files), config), "header"
    ).where("header is not null")
    layouts = mapped.select(
        feed().alias("feed"),
        *_ARRIVAL_ORDER,
        "delimiter",
        transform("header", lambda cell: match_key(cell)).alias("keys"),
        array_compact("roles").alias("roles"),
    )
    with_previous = with_running_aggregates(
        layouts,
        ["feed"],
        _ARRIVAL_ORDER,
        before=previous_row("delimiter", "keys", "roles"),
    )
    delimiter_changed = col("delimiter") != col("before.delimiter")

    def format_array_difference(left: str, right: str) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    return with_previous.where(
        delimiter_changed | (col("keys") != col("before.keys"))
    ).select(
        "source_file",
        "feed",
        col("before.source_file").alias("previous_file"),
        delimiter_changed.alias("delimiter_changed"),
        format_array_difference("before.roles", "roles").alias("columns_lost"),
        format_array_difference("roles", "before.roles").alias("columns_gained"),
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Return files that have data rows and duplicate an earlier file, ignoring the BOM and line endings.

    Files are compared by SHA-256, so only digests are shuffled.
    """
    normalized_content = rtrim(
        replace(strip_bom(col("content")), lit("\r\n"), lit("\n")), lit("\n")
    )
    digest = let(
        normalized_content,
        lambda content: when(content.contains("\n"), sha2(content, 256)),
    )
    digests = checkpoint(files.select(*_ARRIVAL_ORDER, digest.alias("digest"))).where(
        "digest is not null"
    )
    duplicates = with_first_occurrence(digests, ["digest"], _ARRIVAL_ORDER).where(
        "original is not null"
    )
    return duplicates.select(
        "source_file",
        col("original.source_file").alias("original_file"),
        "original.copies",
    )


def _indexes_by_column(roles: Column) -> Column:
    """Return the indexes of the header cells mapped to each canonical column."""

    def find_indexes(column: Column) -> Column:
        return array_compact(
            transform(roles, lambda role, index: when(role == column, index))
        )

    return transform(constant(list(CELL_COLUMNS), "array<string>"), find_indexes)


def _cells_by_column(cells: Column) -> Column:
    def keep_first_non_empty(acc: Column, index: Column) -> Column:
        return when(acc == "", or_empty(get(cells, index))).otherwise(acc)

    return transform(
        "places", lambda indexes: aggregate(indexes, lit(""), keep_first_non_empty)
    )
