"""Incrementally update the clean sales table without reprocessing the full history.

Every batch contains a few late-arriving duplicates spread across all earlier months, so overwriting the
affected partitions would rewrite the whole table. Instead, each batch appends new and changed sales to
`sale_versions` and records the versions they replace in `superseded`. `read_current_sales` merges the two
on read. The `quarantine` table holds rejected rows with their raw values.

Input rows need `raw_id` and `received_at` in addition to the columns required by `clean_and_validate`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, when, xxhash64

from gleanery.functions.dates import utc_period_start
from gleanery.operators.groups import first_per_key, last_per_key
from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_small_input,
)
from gleanery.plans.sales.cleaning import RAW_CELLS, SOURCE_ORDER, clean_and_validate
from gleanery.plans.sales.config import CELL_COLUMNS, CleaningConfig
from gleanery.sources.arrivals import ArrivalColumns
from gleanery.sources.store import Commit, TableStore

_ARRIVAL_COLUMNS = ArrivalColumns("raw_id", "received_at")
_VERSION_KEY = ["raw_id", "commit_no"]


def read_current_sales(store: TableStore) -> DataFrame:
    """Read the clean table: one row per sale, with its number of `copies` and the quarter of its `first_batch`."""
    return _read_current_versions(store).drop("commit_no")


def merge_by_quarter(
    rows: DataFrame, config: CleaningConfig, store: TableStore
) -> DataFrame:
    """Merge the rows in batches by UTC quarter of arrival, oldest first, and return the stored sales.

    Already processed rows are skipped, so an interrupted run resumes where it left off and a
    rerun picks up all new rows, including late-arriving data.
    """
    for batch_id, batch_rows in _ARRIVAL_COLUMNS.changed_quarters(rows, store):
        merge_batch(batch_rows, batch_id, config, store)
    return (
        read_current_sales(store)
        if store.batches
        else _candidates(clean_and_validate(rows, config), config)
    )


def merge_batch(
    rows: DataFrame, batch_id: str, config: CleaningConfig, store: TableStore
) -> None:
    """Idempotently upsert a batch, skipping rows already processed under this or any other batch ID.

    New sales are inserted, and an existing sale is replaced by a duplicate that precedes it in source order.
    """
    if batch_id in store.batches:
        return
    with store.commit(batch_id) as commit:
        validated, partitions = _validate_batch(
            repartition_small_input(
                _ARRIVAL_COLUMNS.claim(rows, rows, store, commit), "raw_id"
            ),
            config,
        )
        _merge_sales(validated, partitions, config, store, commit)
        commit.append("quarantine", validated.where("not valid").drop("valid"))


def replay_quarantine(config: CleaningConfig, store: TableStore) -> DataFrame:
    """Revalidate the quarantined rows with a new configuration and merge those that now pass.

    Returns every replayed row with its new values and its `outcome`: 'clean', 'duplicate' or 'rejected'.
    """
    raw_columns = [col(RAW_CELLS.get(name, name)).alias(name) for name in CELL_COLUMNS]
    quarantined = store.read("quarantine").select(
        "raw_id", "received_at", *SOURCE_ORDER, *raw_columns
    )
    validated, partitions = _validate_batch(quarantined, config)
    with store.commit(f"replay-{len(store.batches) + 1}") as commit:
        _merge_sales(validated, partitions, config, store, commit)
        commit.replace("quarantine", validated.where("not valid").drop("valid"))
    new_versions = store.read("sale_versions", partitions).where(
        col("commit_no") == len(store.batches)
    )
    retained_ids = new_versions.select("raw_id", lit(True).alias("kept"))
    outcome = (
        when(~col("valid"), "rejected")
        .when(col("kept"), "clean")
        .otherwise("duplicate")
    )
    return (
        validated.join(retained_ids, "raw_id", "left")
        .withColumn("outcome", outcome)
        .drop("kept")
    )


def with_missing_rates(config: CleaningConfig, fx_history: DataFrame) -> CleaningConfig:
    """Return a copy of `config` with missing FX rates filled from each currency's latest published rate."""
    latest_rates = last_per_key(
        fx_history.where("rate_to_usd is not null"),
        ["currency"],
        ["rate_date", "published_at"],
    )
    missing_rates = latest_rates.join(config.fx_rates, "currency", "anti").select(
        "currency", "rate_to_usd"
    )
    return replace(config, fx_rates=config.fx_rates.unionByName(missing_rates))


def _validate_batch(
    rows: DataFrame, config: CleaningConfig
) -> tuple[DataFrame, list[str]]:
    columns = [
        "raw_id",
        *config.sale_columns,
        "row_no",
        "received_at",
        "valid",
        "reject_reasons",
    ]
    raw_columns = [
        when(~col("valid"), col(name)).alias(name) for name in RAW_CELLS.values()
    ]
    affected_partitions = collect_set(when(col("valid"), config.sale_partition))
    validated, metrics = checkpoint_with_metrics(
        clean_and_validate(rows, config).select(*columns, *raw_columns),
        periods=affected_partitions,
    )
    return validated, metrics["periods"]


def _candidates(validated: DataFrame, config: CleaningConfig) -> DataFrame:
    audit_columns = [
        lit(1).cast("bigint").alias("copies"),
        utc_period_start("received_at", "quarter").alias("first_batch"),
    ]
    return validated.where("valid").select(
        "raw_id", *config.sale_columns, "row_no", *audit_columns
    )


def _merge_sales(
    validated: DataFrame,
    partitions: list[str],
    config: CleaningConfig,
    store: TableStore,
    commit: Commit,
) -> None:
    candidates = _candidates(validated, config)
    if "sale_versions" in store.tables:
        matched_versions = checkpoint(
            _find_candidate_versions(candidates, partitions, config, store)
        )
        commit.append(
            "superseded", matched_versions, partition_by=config.sale_partition
        )
        existing = lookup_join(
            store.read("sale_versions", partitions),
            matched_versions.select(*_VERSION_KEY),
            _VERSION_KEY,
            [],
            "semi",
        )
        candidates = candidates.unionByName(existing.drop("commit_no"))
    audit_aggregates = {"copies": F.sum("copies"), "first_batch": F.min("first_batch")}
    merged = first_per_key(
        candidates, config.sale_key, SOURCE_ORDER, **audit_aggregates
    )
    versions = merged.select(
        *candidates.columns, lit(len(store.batches) + 1).alias("commit_no")
    )
    commit.append("sale_versions", versions, partition_by=config.sale_partition)


def _find_candidate_versions(
    incoming: DataFrame,
    partitions: list[str],
    config: CleaningConfig,
    store: TableStore,
) -> DataFrame:
    """Return the current versions whose sale key hash matches an incoming row.

    The join uses only key hashes. Collisions are harmless: the existing sale is rewritten unchanged.
    """
    key_hash = xxhash64(*config.sale_key).alias("sale")
    existing = _read_current_versions(store, partitions).select(
        key_hash, *_VERSION_KEY, "order_date"
    )
    return lookup_join(
        existing, incoming.select(key_hash).distinct(), ["sale"], [], "semi"
    ).drop("sale")


def _read_current_versions(
    store: TableStore, partitions: list[str] | None = None
) -> DataFrame:
    versions = store.read("sale_versions", partitions)
    if "superseded" not in store.tables:
        return versions
    return lookup_join(
        versions,
        store.read("superseded", partitions).select(*_VERSION_KEY),
        _VERSION_KEY,
        [],
        "anti",
    )
