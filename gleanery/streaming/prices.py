"""Streaming detection of product price changes in fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.groups import last_per_key
from gleanery.operators.joins import lookup_join
from gleanery.operators.ordering import with_running_aggregates, previous_row
from gleanery.operators.staging import checkpoint_with_metrics
from gleanery.plans.web import listings
from gleanery.plans.web.catalog import SITE_BUCKETS, site_bucket
from gleanery.plans.web.listings import FETCH_ORDER
from gleanery.sources.store import Commit, TableStore
from gleanery.streaming import batches


def detect_price_changes(sightings: DataFrame) -> DataFrame:
    """Return price changes between consecutive sightings of a product where the currency is unchanged."""
    with_previous = with_running_aggregates(
        sightings, ["url"], FETCH_ORDER, before=previous_row("currency", "price")
    )
    return with_previous.where(
        "currency = before.currency and price != before.price"
    ).select(
        "url",
        "fetch_id",
        col("fetched_at").alias("changed_at"),
        "currency",
        col("before.price").alias("old_price"),
        col("price").alias("new_price"),
        (col("price").cast("double") / col("before.price")).alias("price_ratio"),
    )


def track_prices(
    fetches: DataFrame,
    store: TableStore,
    num_buckets: int = SITE_BUCKETS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the `changes` table from a stream of page fetches.

    An in-order fetch is compared only with the product's row in `last_prices`, and any change is appended. A late
    fetch can add a change, or modify or invalidate one already reported, so that product's changes are recomputed
    from `sightings`. All three tables are partitioned by site into `num_buckets` buckets, and each batch reads only
    the buckets it affects.
    """
    bucket = site_bucket(num_buckets)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        priced_sightings = (
            listings.sightings(batch_df)
            .where("price > 0")
            .select("url", *FETCH_ORDER, "currency", "price")
        )
        new_sightings, batch_metrics = checkpoint_with_metrics(
            priced_sightings, buckets=collect_set(bucket)
        )
        if store.batches and not batch_metrics["buckets"]:
            return
        stored_prices = (
            store.read("last_prices", batch_metrics["buckets"])
            if store.batches
            else new_sightings.limit(0)
        )
        earliest_fetches = new_sightings.groupBy("url").agg(
            F.min(struct(*FETCH_ORDER)).alias("first")
        )
        is_late = col("first") < struct(*FETCH_ORDER)
        matched = lookup_join(
            stored_prices, earliest_fetches, ["url"], [], "inner"
        ).withColumn("late", is_late)
        matched, late_metrics = checkpoint_with_metrics(
            matched.drop("first"), buckets=collect_set(when(col("late"), bucket))
        )
        with_baseline = new_sightings.unionByName(
            matched.where("not late").drop("late")
        )
        if late_metrics["buckets"]:
            late_urls = matched.where("late").select("url")
            history, stored_changes = (
                store.read(table, late_metrics["buckets"])
                for table in ("sightings", "changes")
            )
            changes = detect_price_changes(
                with_baseline.unionByName(
                    lookup_join(history, late_urls, ["url"], ["fetch_id"], "semi")
                )
            )
            changes = changes.unionByName(
                lookup_join(stored_changes, late_urls, ["url"], ["fetch_id"], "anti")
            )
        else:
            changes = detect_price_changes(with_baseline)
        latest_prices = last_per_key(
            stored_prices.unionByName(new_sightings), ["url"], FETCH_ORDER
        )
        commit.replace_partitions("changes", changes, bucket, late_metrics["buckets"])
        commit.replace_partitions(
            "last_prices", latest_prices, bucket, batch_metrics["buckets"]
        )
        commit.append("sightings", new_sightings, partition_by=bucket)

    return batches.start(fetches, store, process_batch, trigger_interval)
