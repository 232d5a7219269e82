"""Streaming jobs that triage invoice documents and match them to model responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.dates import utc_date, utc_period_start
from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import checkpoint, checkpoint_with_metrics
from gleanery.plans.invoices import answers, job
from gleanery.plans.invoices.scoring import REVIEW_THRESHOLD
from gleanery.sources.store import Commit, TableStore
from gleanery.streaming import batches

_TIMEOUT_MICROS = 3600 * 1_000_000


def triage_documents(
    documents: DataFrame,
    store: TableStore,
    threshold: float = REVIEW_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Route each incoming .txt document to `extracted`, `needs_review` or `failed` and update the daily counts.

    Counts and records are committed atomically, so the counts always match the output tables.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        triaged = checkpoint(batch_df)
        for table, df in job.split_outputs(triaged).items():
            commit.append(table, df, "json")
        confidence = F.sum(F.round(col("confidence") * 1000).cast("bigint")).alias(
            "confidence_milli"
        )
        counts = triaged.groupBy(utc_date("received_at").alias("received_day")).agg(
            *job.status_counts(), confidence
        )
        sums = [F.sum(name).alias(name) for name in (*job.STATUSES, "confidence_milli")]
        commit.replace(
            "daily_counts",
            store.read_with("daily_counts", counts).groupBy("received_day").agg(*sums),
        )

    id_columns = ("doc_id", "source_file", "received_at")
    return batches.start(
        job.triage(
            job.filter_text_documents(documents), *id_columns, threshold=threshold
        ),
        store,
        process_batch,
        trigger_interval,
    )


def read_daily_triage(store: TableStore) -> DataFrame:
    """Read the daily counts from `triage_documents`, with the mean confidence of the extracted documents."""
    mean = try_divide(
        "confidence_milli", (col("auto_approved") + col("needs_review")) * 1000
    )
    return store.read("daily_counts").select(
        "received_day", *job.STATUSES, mean.alias("mean_confidence")
    )


def match_responses(
    documents: DataFrame,
    responses: DataFrame,
    store: TableStore,
    period: str = "day",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per document in `outcomes`, recording whether it got a valid response within an hour.

    A watermarked stream-stream join would drop late rows and delay output for the latest documents. Instead,
    both sides are stored without their text, partitioned by calendar `period`, and each batch recomputes the
    affected partitions. An outcome can therefore improve when an on-time response is ingested late.
    """
    validated = answers.validate_answers(
        answers.parse_responses(responses.where("doc_id is not null"))
    )
    events = documents.select("doc_id", "received_at").unionByName(
        validated.select("doc_id", *answers.ANSWER_ORDER, "valid"),
        allowMissingColumns=True,
    )

    def collect_periods(timestamp: Column, offset_micros: int = 0) -> Column:
        return collect_set(
            utc_period_start(
                timestamp_micros(unix_micros(timestamp) + offset_micros), period
            ).cast("string")
        )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        event_time = coalesce("received_at", "responded_at")
        new_events, metrics = checkpoint_with_metrics(
            batch_df,
            own=collect_periods(event_time),
            asked=collect_periods(col("responded_at"), -_TIMEOUT_MICROS),
        )
        affected_periods = {*metrics["own"], *metrics["asked"]}
        new_documents = new_events.where("response_id is null").select(
            "doc_id", "received_at"
        )
        new_responses = new_events.where("response_id is not null").drop("received_at")
        # A response can fall in the period after the one containing its document.
        stored_periods = store.partitions("answers")
        next_periods = {
            min((p for p in stored_periods if p > current), default=current)
            for current in affected_periods
        }
        outcomes = _compute_outcomes(
            store.read_with("outcomes", new_documents, affected_periods),
            store.read_with(
                "answers", new_responses, affected_periods | next_periods
            ).distinct(),
        )
        commit.replace_partitions(
            "outcomes",
            outcomes,
            utc_period_start("received_at", period),
            affected_periods,
        )
        commit.append(
            "answers",
            new_responses,
            partition_by=utc_period_start("responded_at", period),
        )

    return batches.start(events, store, process_batch, trigger_interval)


def _compute_outcomes(
    documents: DataFrame, validated_responses: DataFrame
) -> DataFrame:
    latency = (unix_micros("responded_at") - unix_micros("received_at")).alias(
        "wait_us"
    )
    joined = lookup_join(
        validated_responses,
        documents,
        ["doc_id"],
        spread_by=["response_id"],
        how="inner",
    )
    timely_responses = joined.where(latency.between(0, _TIMEOUT_MICROS))
    first_valid = F.min(when(col("valid"), struct(latency, "response_id"))).alias(
        "first"
    )
    response_stats = (
        timely_responses.unionByName(documents, allowMissingColumns=True)
        .groupBy("doc_id", "received_at")
        .agg(count("response_id").alias("timely_responses"), first_valid)
    )
    failure_status = when(col("timely_responses") > 0, "invalid").otherwise("timed_out")
    status = when(isnotnull("first"), "answered").otherwise(failure_status)
    return response_stats.select(
        "doc_id",
        status.alias("status"),
        "timely_responses",
        "first.response_id",
        "first.wait_us",
        "received_at",
    )
