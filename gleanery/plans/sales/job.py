"""Batch job that cleans a folder of inconsistent CSV exports into one sales table with an audit trail."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gleanery.functions import money
from gleanery.operators.staging import checkpoint, checkpoint_with_metrics
from gleanery.plans.sales import report
from gleanery.plans.sales.cleaning import SOURCE_ORDER, clean_and_validate, with_outcome
from gleanery.plans.sales.config import CleaningConfig
from gleanery.plans.sales.exports import conform_to_schema
from gleanery.sources.csv_files import read_folder_chunks
from gleanery.sources.folders import TextFolder
from gleanery.sources.store import TableStore


def open_exports(spark: SparkSession, input_dir: str) -> TextFolder:
    """Open the .csv files in `input_dir`. Raises FileNotFoundError if there are none."""
    folder = TextFolder(spark, input_dir, ".csv")
    if not folder.count:
        raise FileNotFoundError(f"there is no .csv file in {input_dir}")
    return folder


def clean_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    config: CleaningConfig | None = None,
) -> TableStore:
    """Merge, validate, convert and deduplicate every export in `input_dir`.

    Publishes cleaned_sales.csv, run_report.txt, source_files.txt, rejected_rows.csv if any row was rejected, and the
    Parquet tables sales_summary, clean, rejected and issues. They overwrite the output of any previous run.
    """
    config = config or CleaningConfig.from_mapping(spark)
    folder = open_exports(spark, input_dir)
    columns = [*config.sale_columns, "row_no"]
    validated_df = clean_and_validate(
        conform_to_schema(read_folder_chunks(folder), config), config
    )
    classified_df = with_outcome(
        checkpoint(validated_df.select(*columns, "valid", "reject_reasons", "issues")),
        config,
    )
    # Compute and checkpoint the row outcomes once, then derive every output by filtering them.
    outcomes_df, metrics = checkpoint_with_metrics(
        classified_df.drop("valid", "original"), **report.summary_aggregates(config)
    )
    summary_df = _create_summary_df(spark, {"source_files": folder.count, **metrics})
    clean_df = outcomes_df.where("outcome = 'clean'").select(*columns)
    rejected_df = outcomes_df.where("outcome = 'rejected'").select(
        *columns, "reject_reasons"
    )
    issues_df = report.build_issue_log(outcomes_df)

    store = TableStore(spark, output_dir)
    with store.publish() as run:
        run.replace(
            "cleaned_sales.csv",
            clean_df.orderBy(*report.REPORT_ORDER).drop("row_no"),
            "csv",
        )
        run.replace(
            "run_report.txt",
            report.render_report_lines(summary_df, issues_df, config).select("line"),
            "text",
        )
        if metrics["rows_rejected"]:
            run.replace("rejected_rows.csv", rejected_df.orderBy(*SOURCE_ORDER), "csv")
        else:
            run.withdraw("rejected_rows.csv")
        run.replace(
            "source_files.txt",
            folder.names().select("source_file").orderBy("source_file"),
            "text",
        )
        for name, df in {
            "sales_summary": summary_df,
            "clean": clean_df,
            "rejected": rejected_df,
            "issues": issues_df,
        }.items():
            run.replace(name, df)
    return store


def _create_summary_df(
    spark: SparkSession, metrics: dict[str, int | Decimal]
) -> DataFrame:
    types = {
        name: "bigint" if isinstance(value, int) else money.TOTAL_TYPE
        for name, value in metrics.items()
    }
    columns = [
        lit(value).cast(types[name]).alias(name) for name, value in metrics.items()
    ]
    return spark.range(1, numPartitions=1).select(*columns)
