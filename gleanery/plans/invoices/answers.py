"""Parse and validate stored LLM responses, and use them to compare models."""

import json
from collections.abc import Mapping
from decimal import Decimal
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    contains,
    count,
    count_if,
    inline,
    isnull,
    lit,
    lower,
    map_entries,
    min_by,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    try_variant_get,
    when,
)

from gleanery.functions import json_values, money
from gleanery.functions.dates import utc_period_start
from gleanery.functions.expressions import is_true, let, explode_entries
from gleanery.functions.numbers import CENTS_TYPE, parse_amount
from gleanery.functions.text import match_key, or_empty, normalize_whitespace
from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import checkpoint, prevent_pushdown
from gleanery.plans.invoices import patterns
from gleanery.plans.invoices.schemas import INVOICE_FIELDS, INVOICE_SCHEMA

ANSWER_ORDER = ["responded_at", "response_id"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the `json_text` extracted from each `response`, the parsed `answer`, and an `error` if parsing fails."""
    json_values.allow_duplicate_keys(responses.sparkSession)
    error = when(isnull("json_text"), "model response contained no JSON object").when(
        isnull("answer"), "invalid JSON"
    )
    return (
        responses.withColumn("json_text", json_values.object_span("response"))
        .withColumn("answer", json_values.parse_strict(col("json_text")))
        .withColumn("error", error)
    )


def validate_answers(answers: DataFrame, schema: Mapping = INVOICE_SCHEMA) -> DataFrame:
    """Validate each variant `answer` against a JSON Schema, unless it already has an `error`.

    Sets `error` to the first violation, and adds `valid` and, for valid answers, the typed `record`.
    """
    error, record = _schema_columns(json.dumps(schema))
    shape = col("answer")
    if "json_text" in answers.columns:
        shape = json_values.truncate_long_numbers(col("json_text"), shape)
    validated = answers.withColumn("_shape", shape).withColumn("error", error)
    return prevent_pushdown(
        validated.withColumns({"valid": isnull("error"), "record": record}).drop(
            "answer", "_shape"
        ),
        "valid",
    )


def deduplicate_responses(responses: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `response_id` and `columns`, deduplicated by ID. Call after parsing to avoid shuffling response text."""
    return responses.select("response_id", *columns).dropDuplicates(["response_id"])


def compute_key_drift(responses: DataFrame) -> DataFrame:
    """Compute the share of parsed answers with each top-level key and JSON type, per model and UTC month."""
    members = map_entries(try_variant_get("answer", "$", "map<string,variant>"))
    key_types = transform(
        members,
        lambda m: struct(
            m["key"].alias("json_key"),
            json_values.json_type(m["value"]).alias("json_type"),
        ),
    )
    month = utc_period_start("responded_at", "month").alias("month_start")
    objects = checkpoint(
        deduplicate_responses(
            parse_responses(responses), "model", month, key_types.alias("shape")
        ).where("shape is not null")
    )
    group_keys = ["model", "month_start"]
    grouped = objects.select(*group_keys, inline("shape")).groupBy(
        *group_keys, "json_key", "json_type"
    )
    totals = objects.groupBy(*group_keys).agg(count("*").alias("total"))
    shares = _with_share(
        grouped.agg(count("*").alias("responses")), totals, group_keys, "json_key"
    )
    return shares.withColumn("in_schema", col("json_key").isin(*INVOICE_FIELDS))


def summarize_failure_causes(responses: DataFrame) -> DataFrame:
    """Count responses by model and failure cause ('ok' if valid), with the earliest example of each."""
    cause = coalesce(regexp_replace("error", r"\[\d+\]", "[]"), lit("ok")).alias(
        "cause"
    )
    example = min_by("response_id", struct(*ANSWER_ORDER)).alias("example_response_id")
    validated = deduplicate_responses(
        validate_answers(parse_responses(responses)), "model", "responded_at", cause
    )
    causes = checkpoint(
        validated.groupBy("model", "cause").agg(count("*").alias("responses"), example)
    )
    shares = _with_share(
        causes,
        causes.groupBy("model").agg(F.sum("responses").alias("total")),
        ["model"],
        "cause",
    )
    return shares.select("model", "cause", "responses", "share", "example_response_id")


def compute_agreement_with_rules(
    documents: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count how often valid answers match the rule-based extraction of the same document, per model and field."""
    valid_answers = deduplicate_responses(
        validate_answers(parse_responses(responses)).where("valid"),
        "doc_id",
        "model",
        _comparison_fields(col("record")).alias("said"),
    )
    rule_records = documents.select("doc_id", patterns.invoice("text").alias("record"))
    rule_fields = rule_records.select(
        "doc_id", _comparison_fields(col("record")).alias("found")
    )
    pairs = lookup_join(
        valid_answers, rule_fields, ["doc_id"], spread_by=["response_id"], how="inner"
    )

    def field_matches(field: str) -> Column:
        model_value = col("said")[field]
        rule_value = col("found")[field]
        is_match = model_value == rule_value
        if field == "total":
            is_match = F.abs(
                money.as_decimal(model_value) - money.as_decimal(rule_value)
            ) < lit(Decimal("0.005"))
        return when(rule_value.isNotNull(), is_true(is_match))

    comparisons = explode_entries(
        {field: field_matches(field) for field in INVOICE_FIELDS}
    )
    return (
        pairs.select("model", comparisons.alias("field", "agrees"))
        .groupBy("model", "field")
        .agg(
            count("*").alias("compared"),
            count_if(isnull("agrees")).alias("rule_missing"),
            count_if("agrees").alias("agreed"),
            count_if(~col("agrees")).alias("differed"),
        )
    )


def find_ungrounded_values(documents: DataFrame, responses: DataFrame) -> DataFrame:
    """Find invoice numbers, vendors and totals in valid answers that do not appear in the source document.

    Strings are compared as whole words by match key. Totals match in either decimal notation, ignoring sign.
    """

    def padded_match_key(text: Column | str) -> Column:
        return concat(lit(" "), match_key(text), lit(" "))

    def ungrounded_text(field: str) -> Column:
        return let(
            padded_match_key(field),
            lambda key: when((trim(key) != "") & ~contains("words", key), col(field)),
        )

    numbers = array_distinct(
        regexp_extract_all(or_empty("text"), lit(r"\d(?:[\d.,]*\d)?"), 0)
    )
    amounts = transform(numbers, lambda number: parse_amount(number))
    document_values = documents.select(
        "doc_id", padded_match_key("text").alias("words"), amounts.alias("amounts")
    )
    fields = ("record.invoice_number", "record.vendor", "record.total")
    model_values = deduplicate_responses(
        validate_answers(parse_responses(responses)).where("valid"),
        "doc_id",
        "model",
        *fields
    )
    is_total_grounded = is_true(
        array_contains(
            "amounts", F.abs(money.as_decimal(col("total"))).cast(CENTS_TYPE)
        )
    )
    ungrounded = {
        "invoice_number": ungrounded_text("invoice_number"),
        "vendor": ungrounded_text("vendor"),
        "total": when(
            ~is_total_grounded,
            coalesce(money.format_double(col("total")), lit("out of range")),
        ),
    }
    return (
        lookup_join(
            model_values,
            document_values,
            ["doc_id"],
            spread_by=["response_id"],
            how="inner",
        )
        .select(
            "response_id",
            "doc_id",
            "model",
            explode_entries(ungrounded).alias("field", "value"),
        )
        .where("value is not null")
    )


@cache
def _schema_columns(schema_json: str) -> tuple[Column, Column]:
    schema = json.loads(schema_json)
    answer = col("answer")
    error = coalesce("error", json_values.first_violation(col("_shape"), schema))
    return error, when(isnull("error"), json_values.cast_to_schema(answer, schema))


def _comparison_fields(record: Column) -> Column:
    """Return a struct of the normalized invoice fields used to compare two extractions."""
    text_fields = [
        name for name in INVOICE_FIELDS if name not in ("total", "line_items")
    ]
    normalized = [
        when(record[name].isNotNull(), lower(normalize_whitespace(record[name]))).alias(
            name
        )
        for name in text_fields
    ]
    return struct(
        *normalized,
        record["total"].alias("total"),
        size(record["line_items"]).alias("line_items")
    )


def _with_share(
    counts: DataFrame, totals: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    joined = lookup_join(counts, totals, keys, [spread_by], how="inner")
    return joined.withColumn("share", col("responses") / col("total")).drop("total")
