"""Data quality and revenue metrics for cleaned rows. Amounts are in USD."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    min_by,
    percentile_approx,
    split,
    struct,
    when,
)

from gleanery.functions.dates import utc_period_start
from gleanery.plans.sales.cleaning import SOURCE_ORDER
from gleanery.plans.sales.exports import feed
from gleanery.plans.sales.report import outcome_counts


def build_feed_scorecard(outcomes: DataFrame) -> DataFrame:
    """Count row outcomes per feed and UTC month of arrival. Expects the output of `with_outcome`."""
    month = utc_period_start("received_at", "month").alias("month_start")
    cross_feed_duplicates = count_if(feed("original.source_file") != feed()).alias(
        "cross_feed_duplicates"
    )
    by_file = outcomes.groupBy("source_file", month).agg(
        *outcome_counts(), cross_feed_duplicates
    )
    sums = [
        F.sum(name).alias(name)
        for name in by_file.columns
        if name not in ("source_file", "month_start")
    ]
    by_feed = by_file.groupBy(feed().alias("feed"), "month_start").agg(
        count("*").alias("files"), *sums
    )
    return by_feed.withColumn("reject_rate", col("rows_rejected") / col("rows_in"))


def summarize_reject_reasons(validated: DataFrame) -> DataFrame:
    """Count rejected rows per feed and reason, and sum the revenue of rows rejected for that reason alone."""
    is_sole_cause = col("reason") == col("reject_reasons")
    blocked_revenue = when(
        is_sole_cause & (col("line_total_usd") > 0), col("line_total_usd")
    ).otherwise(0)
    return (
        validated.where("not valid")
        .withColumn("reason", explode(split("reject_reasons", "; ")))
        .groupBy(feed().alias("feed"), "reason")
        .agg(
            count("*").alias("rows_rejected"),
            count_if(is_sole_cause).alias("sole_cause_rows"),
            F.sum(blocked_revenue).alias("blocked_usd"),
            min_by("raw_id", struct(*SOURCE_ORDER)).alias("example_raw_id"),
        )
    )


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales, customers, units and revenue per country and month, per country, and overall."""
    rollup = (
        sales.withColumn("order_month", col("order_date").cast("string").substr(1, 7))
        .rollup("country", "order_month")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("customer_name").alias("customers"),
            F.sum("quantity").alias("units"),
            F.sum("line_total_usd").alias("revenue_usd"),
        )
    )
    # A rollup of an empty DataFrame has no grand total row, so union a row of zeros to guarantee one.
    zero_row = sales.sparkSession.sql("select null, null, 0, 0, 0, 0")
    level = (
        when(isnull("country"), "all")
        .when(isnull("order_month"), "country")
        .otherwise("month")
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("sale_count", "customers", "units", "revenue_usd")
    ]
    return (
        rollup.union(zero_row)
        .groupBy(level.alias("level"), "country", "order_month")
        .agg(*sums)
        .fillna("(all)")
    )


def line_total_quantiles(sales: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quantiles (0.01% rank error) of line totals per source currency."""
    summary = (
        sales.withColumn("total", col("line_total_usd").cast("double"))
        .groupBy("currency_original")
        .agg(
            count("*").alias("sale_count"),
            F.min("total").alias("min_usd"),
            F.max("total").alias("max_usd"),
            percentile_approx("total", [0.5, 0.9, 0.99], 10_000).alias("quantiles"),
        )
    )
    quantiles = {
        f"p{percentile}_usd": col("quantiles")[index]
        for index, percentile in enumerate((50, 90, 99))
    }
    return summary.withColumns(quantiles).drop("quantiles")
