"""Outputs of a cleaning run: the ordered clean table, the issue log, the summary and the text report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    format_number,
    format_string,
    lit,
    posexplode,
    size,
    when,
)

from gleanery.operators.groups import split_duplicate_candidates
from gleanery.operators.ordering import number_rows
from gleanery.operators.rules import issue
from gleanery.operators.staging import checkpoint
from gleanery.plans.sales.cleaning import SOURCE_ORDER, deduplicate_sales, with_outcome
from gleanery.plans.sales.config import CleaningConfig

REPORT_ORDER = ["order_date", "order_id", *SOURCE_ORDER]

# Maps each summary count column to its label in the text report.
_COUNT_LABELS = {
    "source_files": "Source files merged",
    "rows_in": "Rows read (raw)",
    "rows_clean": "Rows clean",
    "rows_rejected": "Rows rejected",
    "duplicates_removed": "Duplicates removed",
    "issues_logged": "Issues logged",
}
_ISSUE_HEADING = " Issue log (data quality problems found and how they were handled):"
_REPORT_WIDTH = 64
_WHOLE_ROW = "(row)"


def build_ordered_sales(
    validated_df: DataFrame, config: CleaningConfig, *columns: str
) -> DataFrame:
    """Build the clean table with `columns` and a `sort_no` by order date, order id (as a string) and source order."""
    output_columns = dict.fromkeys([*config.sale_columns, *SOURCE_ORDER, *columns])
    valid_df = checkpoint(
        validated_df.where("valid").select(*dict.fromkeys([*output_columns, "valid"]))
    )
    # Rows with a unique sale key skip deduplication, so they are shuffled only for row numbering.
    candidates_df, unique_df = split_duplicate_candidates(valid_df, config.sale_key)
    sales_df = checkpoint(
        deduplicate_sales(candidates_df, config, *output_columns)
    ).unionByName(unique_df.select(*output_columns))
    return number_rows(sales_df, REPORT_ORDER, "sort_no", reread=True)


def build_issue_entries(
    validated_df: DataFrame, is_duplicate: Column, *columns: str
) -> DataFrame:
    """Return one row per rule violation and per removed duplicate. `entry_no` orders the entries of a source row."""
    duplicate_issue = issue(
        _WHOLE_ROW, lit("duplicate order"), "removed (kept first occurrence)"
    )
    all_issues = when(is_duplicate, array_append("issues", duplicate_issue)).otherwise(
        col("issues")
    )
    id_columns = [*columns, *SOURCE_ORDER, "order_id"]
    entries_df = validated_df.select(
        *id_columns, posexplode(all_issues).alias("entry_no", "issue")
    )
    return entries_df.select(*id_columns, "entry_no", "issue.*")


def build_issue_log(outcomes_df: DataFrame, *columns: str) -> DataFrame:
    """Return all issues numbered by `issue_no`: rule violations in source order, then removed duplicates."""
    entries_df = build_issue_entries(
        outcomes_df, col("outcome") == "duplicate", *columns
    )
    flagged_df = entries_df.withColumn("is_removal", col("column_name") == _WHOLE_ROW)
    numbered_df = number_rows(
        flagged_df, ["is_removal", *SOURCE_ORDER, "entry_no"], "issue_no"
    )
    return numbered_df.select("issue_no", *entries_df.drop("entry_no").columns)


def summarize(
    validated_df: DataFrame, source_files_df: DataFrame, config: CleaningConfig
) -> DataFrame:
    """Return one row of counts and total revenue. `source_files_df` has a row per file, including empty files."""
    is_valid = col("valid")
    # Rejected rows share one group key, so partial aggregation reduces them to one row per task before the shuffle.
    group_keys = [
        when(is_valid, col(name)).alias(name)
        for name in (*config.sale_key, config.line_total)
    ]
    grouped_df = validated_df.groupBy(*group_keys, is_valid).agg(
        F.count("*").alias("rows"), F.sum(size("issues")).alias("issues")
    )
    duplicate_count = _sum_or_zero(when(is_valid, col("rows") - 1))
    return grouped_df.unionByName(
        source_files_df.select("source_file"), allowMissingColumns=True
    ).agg(
        F.count("source_file").alias("source_files"),
        _sum_or_zero(col("rows")).alias("rows_in"),
        count_if(is_valid).alias("rows_clean"),
        _sum_or_zero(when(~is_valid, col("rows"))).alias("rows_rejected"),
        duplicate_count.alias("duplicates_removed"),
        (_sum_or_zero(col("issues")) + duplicate_count).alias("issues_logged"),
        _sum_or_zero(col(config.line_total)).alias(_revenue_column(config)),
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions over `outcome` that count the input, clean, rejected and duplicate rows."""
    return [count.alias(name) for name, count in _outcome_counts().items()]


def summary_aggregates(config: CleaningConfig) -> dict[str, Column]:
    """Return aggregate expressions for all summary metrics except the file count. Requires an `outcome` column."""
    counts = _outcome_counts()
    revenue = _sum_or_zero(when(col("outcome") == "clean", col(config.line_total)))
    issue_count = _sum_or_zero(array_size("issues")) + counts["duplicates_removed"]
    return {**counts, "issues_logged": issue_count, _revenue_column(config): revenue}


def build_file_manifest(
    validated_df: DataFrame, source_files_df: DataFrame, config: CleaningConfig
) -> DataFrame:
    """Compute the summary metrics for each source file. Files without rows appear with zeros."""
    outcomes_df = with_outcome(validated_df, config).select(
        "source_file", "outcome", "issues", config.line_total
    )
    return (
        outcomes_df.unionByName(
            source_files_df.select("source_file"), allowMissingColumns=True
        )
        .groupBy("source_file")
        .agg(
            *[
                metric.alias(name.removeprefix("total_"))
                for name, metric in summary_aggregates(config).items()
            ]
        )
    )


def render_report_lines(
    summary_df: DataFrame, issues_df: DataFrame, config: CleaningConfig
) -> DataFrame:
    """Render the report as `line_no` and `line`. Preserves the order of `issues_df`, so writing needs no sort."""

    def format_metric(label: str, value: Column) -> Column:
        return concat(lit(f" {label:<20}: "), value)

    border = lit("=" * _REPORT_WIDTH)
    separator = lit("-" * _REPORT_WIDTH)
    header_lines = [
        border,
        lit(" RUN REPORT"),
        border,
        *[
            format_metric(label, col(name).cast("string"))
            for name, label in _COUNT_LABELS.items()
        ],
        format_metric(
            f"Total revenue ({config.reporting_currency})",
            format_number(_revenue_column(config), 2),
        ),
        separator,
        lit(_ISSUE_HEADING),
        separator,
    ]
    fields = ("issue_no", "source_file", "order_id", "column_name", "problem", "action")
    header_df = summary_df.select(posexplode(array(*header_lines))).select(
        (col("pos") + 1).cast("bigint"), "col"
    )
    body_df = issues_df.select(
        col("issue_no") + len(header_lines),
        format_string(" %2d. [%s] order %s / %s: %s -> %s", *fields),
    )
    footer_df = summary_df.select(col("issues_logged") + len(header_lines) + 1, border)
    return header_df.union(body_df).union(footer_df).toDF("line_no", "line")


def _outcome_counts() -> dict[str, Column]:
    metric_names = {
        "clean": "rows_clean",
        "rejected": "rows_rejected",
        "duplicate": "duplicates_removed",
    }
    counts = {
        name: count_if(col("outcome") == outcome)
        for outcome, name in metric_names.items()
    }
    return {"rows_in": F.count("outcome"), **counts}


def _revenue_column(config: CleaningConfig) -> str:
    return f"total_revenue_{config.reporting_currency.lower()}"


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))
