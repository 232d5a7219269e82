"""Audit the output files that the three jobs publish at fixed paths."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from gleanery.sources.storage import Folder, escape_glob
from gleanery.sources.store import FORMAT_OPTIONS

# Each deliverable's name, file format, and the column summed for its control total.
DELIVERABLES = [
    ("cleaned_sales.csv", "csv", "line_total_{currency}"),
    ("rejected_rows.csv", "csv", "line_total_{currency}"),
    ("run_report.txt", "text", None),
    ("products.csv", "csv", "price"),
    ("products.json", "json", "price"),
    ("extracted_invoices.json", "json", "total"),
    ("needs_review.json", "json", "total"),
]


def build_inventory(
    spark: SparkSession, output_dir: str, reporting_currency: str = "USD"
) -> DataFrame:
    """Return one row per deliverable with its `present` flag, number of `records` and `control_total`.

    Metrics are computed only from the published files, read as a downstream consumer would read them.
    """
    folder = Folder(spark, output_dir)

    def summarize_deliverable(
        name: str, file_format: str, column_template: str | None
    ) -> DataFrame:
        column = column_template and column_template.format(
            currency=reporting_currency.lower()
        )
        if present := folder.has(name):
            schema = f"{column} double" if file_format == "json" else None
            path = escape_glob(f"{output_dir}/{name}")
            records = spark.read.load(
                path, file_format, schema, **FORMAT_OPTIONS[file_format]
            )
        else:
            records = spark.range(0).toDF(column or "value")
        total = (
            coalesce(F.sum(col(column).cast("decimal(38,2)")), lit(0))
            if column
            else lit(None)
        )
        metrics = count("*").alias("records"), total.cast("double").alias(
            "control_total"
        )
        return records.agg(
            lit(name).alias("deliverable"), lit(present).alias("present"), *metrics
        )

    return reduce(
        DataFrame.union,
        (summarize_deliverable(*deliverable) for deliverable in DELIVERABLES),
    )
