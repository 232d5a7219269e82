"""Brute-force reference implementations of the invoice queries, using the standard library's JSON parser."""

import datetime as dt
import json
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from functools import cached_property

from tests.brute_force.common import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    Tables,
    count,
    to_fraction,
    extend,
    group,
    match_key,
    to_micros,
    month_start,
    parse_number_with_commas,
    select_columns,
    round_half_up,
    normalize_whitespace,
    multiply_or_none,
)
from tests.brute_force.sales import parse_amount
from tests.brute_force.web import WebReference

FIELDS = ["invoice_number", "invoice_date", "vendor", "currency", "total", "line_items"]
QUARTER_WEIGHTS = [6, 4, 4, 3, 6, 4]
THRESHOLD = Fraction("0.85")

# A schema is a scalar type, a list holding one item schema, or a (required keys, property schemas) tuple.
ITEM_SCHEMA = (
    ["description", "quantity", "unit_price"],
    {"description": str, "quantity": float, "unit_price": float},
)
INVOICE_SCHEMA = (
    [*FIELDS[:3], "total", "currency", "line_items"],
    dict(zip(FIELDS, [str, str, str, str, float, [ITEM_SCHEMA]])),
)
PAYMENT_SCHEMA = (
    ["invoice_number", "payment"],
    {
        "invoice_number": str,
        "payment": (["paid"], {"paid": bool, "terms_days": float, "references": [str]}),
    },
)
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    int: "number",
    bool: "boolean",
}


def find_schema_violations(value, schema, path="$"):
    expected_type = {tuple: dict, list: list}.get(type(schema), schema)
    if not isinstance(value, (int, float) if expected_type is float else expected_type):
        yield f"{path}: expected {JSON_TYPES[expected_type]}, got {type(value).__name__}"
    elif expected_type is dict:
        yield from (
            f"{path}.{key}: required field is missing/null"
            for key in schema[0]
            if value.get(key) is None
        )
        for key in (key for key in schema[1] if value.get(key) is not None):
            yield from find_schema_violations(
                value[key], schema[1][key], f"{path}.{key}"
            )
    elif expected_type is list:
        for index, item in enumerate(value):
            yield from find_schema_violations(item, schema[0], f"{path}[{index}]")


def parse_response(response):
    """Extract the JSON object from a model response and return (JSON text, parsed object, error)."""
    text = response or ""
    if not 0 <= text.find("{") < text.rfind("}"):
        return None, None, "model response contained no JSON object"
    text = text[text.find("{") : text.rfind("}") + 1]
    try:
        return text, json.loads(text, parse_constant=int), None
    except ValueError:
        return text, None, "invalid JSON"


def find_all(pattern, text):
    return re.findall(
        pattern.replace(r"\s", WHITESPACE_PATTERN), text, re.IGNORECASE | re.ASCII
    )


def as_float(value):
    return None if value is None else float(value)


def to_iso_date(text):
    months = [dt.date(2000, month, 1).strftime("%b").lower() for month in range(1, 13)]
    for month_name, day, year in find_all(
        r"^([A-Za-z]+)\.?\s+(\d{1,2}),?\s+(\d{4})", text or ""
    ):
        if month_name[:3].lower() in months:
            return f"{year}-{months.index(month_name[:3].lower()) + 1:02}-{day:0>2}"
    return text[:10] if find_all(r"^\d{4}-\d\d-\d\d", text or "") else text or None


def parse_document(raw_text):
    text = re.sub("\r\n?", "\n", raw_text or "")

    def find_first(pattern):
        return next(
            (match.strip(WHITESPACE_CHARS) for match in find_all(pattern, text)), None
        )

    totals = map(
        parse_number_with_commas,
        find_all(r"(?<!sub)(?:total|amount due)[^0-9]{0,20}?([0-9][0-9.,]*)", text),
    )
    totals = [float(total) for total in totals if total is not None]
    item_matches = [
        m
        for line in text.splitlines()
        for m in find_all(r"^\s*([0-9]+)\s*x\s*(.+?)\s*@\s*\$?([0-9.,]+)", line)
    ]
    words = re.findall(r"\w+", text)
    date_text = find_first(r"Date\s*[:-]?\s*([0-9A-Za-z ,/.-]+)")
    return {
        "invoice_number": find_first(
            r"Invoice\s*#?\s*[:-]?\s*([A-Za-z0-9][A-Za-z0-9-]*\d[A-Za-z0-9-]*)"
        ),
        "invoice_date": to_iso_date(date_text),
        "vendor": find_first(r"(?:From|Vendor|Seller)\s*[:-]?\s*(.+)"),
        "currency": next(
            (
                code
                for code, symbol in zip(("USD", "EUR", "GBP"), "$€£")
                if symbol in text or code in words
            ),
            None,
        ),
        "total": max(totals, default=None),
        "line_items": [
            dict(
                zip(
                    ITEM_SCHEMA[0],
                    (
                        description.strip(WHITESPACE_CHARS),
                        float(quantity),
                        as_float(parse_number_with_commas(price)),
                    ),
                )
            )
            for quantity, description, price in item_matches
        ],
        "date_text": date_text,
        "candidates": len(totals),
    }


def weighted_confidence(percents):
    return round_half_up(
        Fraction(
            sum(p * w for p, w in zip(percents, QUARTER_WEIGHTS)),
            100 * sum(QUARTER_WEIGHTS),
        ),
        3,
    )


def format_number(number):
    whole, _, fraction = format(Decimal(number), "f").partition(".")
    return f"{whole}.{fraction.rstrip('0') or '0'}"


def format_mismatch_reason(total, items_sum):
    return f"total {format_number(repr(float(total)))} does not reconcile with line-item sum {format_number(f'{items_sum * 100}e-2')}"


class InvoiceScore:
    def __init__(self, record):
        number, date, vendor, currency, stated_total, items = (
            record[field] for field in FIELDS
        )
        items, total = items or [], to_fraction(stated_total)
        amounts = [
            item
            and multiply_or_none(
                to_fraction(item["quantity"]), to_fraction(item["unit_price"])
            )
            for item in items
        ]
        self.sum = (
            round_half_up(sum(amounts)) if amounts and None not in amounts else None
        )
        self.reconciles = None
        if total is not None and self.sum is not None:
            self.reconciles = total > 0 and -max(self.sum, 1) <= 10 * (
                total - self.sum
            ) <= max(self.sum, total)
        self.percents = [
            (
                0
                if not number
                else (
                    100
                    if re.fullmatch(
                        "[A-Za-z0-9][A-Za-z0-9-]*[0-9][A-Za-z0-9-]*", number
                    )
                    else 60
                )
            ),
            (
                0
                if not date
                else 100 if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", date) else 40
            ),
            0 if not vendor else 95 if len(vendor.strip(WHITESPACE_CHARS)) >= 3 else 60,
            0 if not currency else 100 if re.fullmatch("[A-Z]{3}", currency) else 50,
            0 if total is None else {True: 100, False: 30, None: 70}[self.reconciles],
            (
                30
                if not items
                else (
                    100
                    if None not in amounts
                    and all(item["description"] for item in items)
                    else 60
                )
            ),
        ]
        self.confidence = weighted_confidence(self.percents)
        low_confidence_fields = sorted(
            field for field, percent in zip(FIELDS, self.percents) if percent < 50
        )
        field_issues = [
            low_confidence_fields
            and f"low-confidence field(s): {', '.join(low_confidence_fields)}",
            self.percents[1] == 40 and f"date not normalized to ISO 8601: '{date}'",
            self.percents[3] == 50
            and f"currency not a valid ISO 4217 code: '{currency}'",
            self.reconciles is False and format_mismatch_reason(stated_total, self.sum),
            not items and "no line items extracted",
        ]
        self.doubts = [issue for issue in field_issues if issue]
        threshold_reasons = [
            f"overall confidence {float(self.confidence)} below review threshold 0.85"
        ]
        self.reasons = "; ".join(
            self.doubts + threshold_reasons * (self.confidence < THRESHOLD)
        )


def outcome(record, error):
    if error := error or next(find_schema_violations(record, INVOICE_SCHEMA), None):
        return "failed", error, *[None] * 8
    score = InvoiceScore(record)
    header_values = [record[field] for field in FIELDS[:4]]
    status = "needs_review" if score.reasons else "auto_approved"
    return (
        status,
        None,
        *header_values,
        float(record["total"]),
        len(record["line_items"]),
        score.confidence,
        score.reasons,
    )


class InvoicesReference(Tables):
    @cached_property
    def documents(self):
        return [
            extend(doc, found=parse_document(doc.text)) for doc in self.invoice_docs
        ]

    @cached_property
    def text_files(self):
        return [doc for doc in self.documents if doc.source_file.endswith(".txt")]

    @cached_property
    def responses(self):
        responses = []
        for row in {row.response_id: row for row in self.model_responses}.values():
            text, payload, parse_error = parse_response(row.response)
            error = parse_error or next(
                find_schema_violations(payload, INVOICE_SCHEMA), None
            )
            responses.append(
                extend(
                    row,
                    text=text,
                    answer=payload,
                    unreadable=parse_error,
                    error=error,
                    valid=not error,
                )
            )
        return sorted(responses, key=lambda row: (row.responded_at, row.response_id))

    @cached_property
    def answers_to(self):
        return group(self.responses, lambda row: row.doc_id)

    @cached_property
    def records(self):
        ordered = sorted(
            self.invoice_records, key=lambda row: (row.received_at, row.record_id)
        )
        return [extend(row, **vars(InvoiceScore(vars(row)))) for row in ordered]

    @cached_property
    def rates(self):
        return {row.currency: row.rate_to_usd for row in self.fx_rates}

    def found(self, fields):
        return [
            (doc.doc_id, *[doc.found[field] for field in fields.split()])
            for doc in self.documents
        ]

    def invoice_header_fields(self):
        return self.found("invoice_number vendor date_text invoice_date")

    def invoice_totals(self):
        return self.found("candidates total currency")

    def invoice_line_items(self):
        for doc_id, items in self.found("line_items"):
            yield from (
                (doc_id, line_no, *item.values())
                for line_no, item in enumerate(items, 1)
            )

    def extract_invoice_folder(self):
        return [(doc.source_file, *outcome(doc.found, None)) for doc in self.text_files]

    def invoice_triage_summary(self):
        counts = Counter(row[1] for row in self.extract_invoice_folder())
        return [
            (
                counts.total() - counts["failed"],
                counts["needs_review"],
                counts["auto_approved"],
                counts["failed"],
                0.85,
            )
        ]

    def stream_invoice_triage(self):
        for day, docs in group(
            self.text_files, lambda doc: doc.received_at.date()
        ).items():
            outcomes = [outcome(doc.found, None) for doc in docs]
            counts = Counter(row[0] for row in outcomes)
            scores = [row[-2] for row in outcomes if row[0] != "failed"]
            mean_confidence = float(sum(scores) / len(scores)) if scores else None
            yield day, counts["auto_approved"], counts["needs_review"], counts[
                "failed"
            ], mean_confidence

    def response_json(self):
        return select_columns(self.responses, "response_id text unreadable")

    def response_schema_gate(self):
        return select_columns(self.responses, "response_id valid error")

    def response_custom_schema(self):
        for row in self.responses:
            error = row.unreadable or next(
                find_schema_violations(row.answer, PAYMENT_SCHEMA), None
            )
            yield row.response_id, not error, error, (
                None if error else row.answer["payment"]["paid"]
            )

    def response_key_drift(self):
        parsed = [row for row in self.responses if not row.unreadable]
        for model_month, rows in group(
            parsed, lambda row: (row.model, month_start(row.responded_at))
        ).items():
            key_counts = Counter(
                (key, JSON_TYPES.get(type(v), "null"))
                for row in rows
                for key, v in row.answer.items()
            )
            yield from (
                (*model_month, key, json_type, n, n / len(rows), key in FIELDS)
                for (key, json_type), n in key_counts.items()
            )

    def model_failure_breakdown(self):
        for model, responses in group(self.responses, lambda row: row.model).items():
            for cause, rows in group(
                responses, lambda row: re.sub(r"\[\d+]", "[]", row.error or "ok")
            ).items():
                yield model, cause, len(rows), len(rows) / len(responses), rows[
                    0
                ].response_id

    def extractor_agreement(self):
        def values_match(model_value, regex_value):
            if isinstance(regex_value, float):
                return to_fraction(model_value) is not None and abs(
                    to_fraction(model_value) - to_fraction(regex_value)
                ) < Fraction(5, 1000)
            return (
                len(model_value) == len(regex_value)
                if isinstance(regex_value, list)
                else normalize_whitespace(model_value).lower()
                == normalize_whitespace(regex_value).lower()
            )

        pairs = [
            (row, doc.found)
            for doc in self.documents
            for row in self.answers_to[doc.doc_id]
            if row.valid
        ]
        for model, model_pairs in group(pairs, lambda pair: pair[0].model).items():
            for field in FIELDS:
                matches = [
                    values_match(row.answer[field], extracted[field])
                    for row, extracted in model_pairs
                    if extracted[field] is not None
                ]
                yield model, field, len(model_pairs), len(model_pairs) - len(
                    matches
                ), sum(matches), len(matches) - sum(matches)

    def ungrounded_model_values(self):
        for doc in self.documents:
            amounts = {
                parse_amount(number.rstrip(".,"))
                for number in re.findall("[0-9][0-9.,]*", doc.text or "")
            } - {None}
            for row in (row for row in self.answers_to[doc.doc_id] if row.valid):
                response_key = (row.response_id, doc.doc_id, row.model)
                total = float(row.answer["total"])
                for field in ("invoice_number", "vendor"):
                    if (key := match_key(row.answer[field])) and not re.search(
                        rf"\b{key}\b", match_key(doc.text)
                    ):
                        yield *response_key, field, row.answer[field]
                if round_half_up(to_fraction(abs(total))) not in amounts:
                    yield *response_key, "total", (
                        "out of range"
                        if to_fraction(total) is None
                        else format_number(repr(total))
                    )

    def reported_confidence_blend(self):
        for row in (row for row in self.responses if row.valid):
            score, reported_scores = InvoiceScore(row.answer), [
                (row.reported or {}).get(field) for field in FIELDS
            ]
            blended = [
                (
                    min(percent, int(round_half_up(to_fraction(reported)) * 100))
                    if reported is not None and 0 <= reported <= 1
                    else percent
                )
                for percent, reported in zip(score.percents, reported_scores)
            ]
            needs_review = (
                bool(score.reasons)
                or min(blended) < 50
                or weighted_confidence(blended) < THRESHOLD
            )
            yield row.response_id, score.confidence, weighted_confidence(
                blended
            ), needs_review

    def triage_model_responses(self):
        for doc in self.text_files:
            no_response = (None, None, "no model response")
            response_id, *payload_and_error = [
                no_response,
                *select_columns(
                    self.answers_to[doc.doc_id], "response_id answer error"
                ),
            ][-1]
            yield doc.doc_id, doc.source_file, response_id, *outcome(*payload_and_error)

    def resume_invoice_extraction(self):
        for doc in self.text_files:
            state = ("pending", 0, None, None, None)
            for attempts, row in enumerate(self.answers_to[doc.doc_id], 1):
                run_no = (
                    1
                    if row.responded_at < dt.datetime(2025, 7, 1, tzinfo=dt.UTC)
                    else 2
                )
                state = (
                    "extracted" if row.valid else "failed",
                    attempts,
                    row.response_id,
                    row.error,
                    run_no,
                )
                if row.valid:
                    break
            yield doc.doc_id, *state

    def stream_response_matching(self):
        for doc in self.documents:
            responses = self.answers_to[doc.doc_id]
            with_latency = [
                extend(row, wait=to_micros(row.responded_at - doc.received_at))
                for row in responses
            ]
            in_window = [row for row in with_latency if 0 <= row.wait <= 3600 * 10**6]
            valid = select_columns(
                [row for row in in_window if row.valid], "response_id wait"
            )
            status = "answered" if valid else "invalid" if in_window else "timed_out"
            yield doc.doc_id, status, len(in_window), *(
                valid[0] if valid else (None, None)
            )

    def invoice_reconciliation(self):
        return select_columns(self.records, "record_id sum reconciles")

    def invoice_confidence(self):
        return [
            (row.record_id, *[Fraction(p, 100) for p in row.percents], row.confidence)
            for row in self.records
        ]

    def invoice_review_reasons(self):
        return [
            (row.record_id, row.confidence, bool(row.reasons), row.reasons)
            for row in self.records
        ]

    def invoice_review_queue(self):
        pending = sorted(
            (r for r in self.records if r.reasons and r.found_wrong is None),
            key=lambda r: r.confidence,
        )
        ranked = [extend(row, no=rank) for rank, row in enumerate(pending, 1)]
        return select_columns(
            ranked, "record_id no invoice_number vendor total confidence reasons"
        )

    def review_threshold_sweep(self):
        for threshold_pct in range(80, 101):
            counts = Counter(
                (bool(r.doubts) or r.confidence * 100 < threshold_pct, r.found_wrong)
                for r in self.records
            )
            flagged = counts[True, True] + counts[True, False] + counts[True, None]
            yield threshold_pct, flagged, counts.total() - flagged, counts[
                True, True
            ], counts[False, True], counts[True, False]

    def duplicate_invoices(self):
        invoices = group(
            self.records,
            lambda row: (match_key(row.vendor), match_key(row.invoice_number)),
        )
        for key, (first, *duplicates) in invoices.items():
            for row in duplicates if all(key) else []:
                same_total = row.total == first.total or repr(row.total) == repr(
                    first.total
                )
                yield row.record_id, *key, first.record_id, same_total and row.currency == first.currency

    def vendor_spend_usd(self):
        duplicate_ids = {row[0] for row in self.duplicate_invoices()}
        payable = [
            r
            for r in self.records
            if not r.reasons and not r.found_wrong and r.record_id not in duplicate_ids
        ]
        for key, rows in group(
            payable, lambda row: (match_key(row.vendor), row.invoice_date[:7])
        ).items():
            usd_totals = [
                round_half_up(
                    multiply_or_none(to_fraction(r.total), self.rates[r.currency])
                )
                for r in rows
                if r.currency in self.rates
            ]
            yield *key, len(rows), len(rows) - len(usd_totals), sum(
                usd_totals, Fraction(0)
            )

    def invoice_price_check(self):
        best_offers = {
            key: (price, url)
            for key, rank, url, price, _ in WebReference(self.folder).cheapest_offers()
            if rank == 1
        }
        for row in (row for row in self.records if row.currency in self.rates):
            for line_no, item in enumerate(row.line_items or [], 1):
                if (
                    item
                    and (to_fraction(item["unit_price"]) or 0) > 0
                    and (key := normalize_whitespace(item["description"]).lower())
                    in best_offers
                ):
                    billed_usd = round_half_up(
                        multiply_or_none(
                            to_fraction(item["unit_price"]), self.rates[row.currency]
                        )
                    )
                    yield row.record_id, line_no, key, billed_usd, *best_offers[
                        key
                    ], billed_usd - best_offers[key][0]

    def learn_confidence_calibration(self):
        reviewed_by_score = group(
            [row for row in self.records if row.found_wrong is not None],
            lambda row: row.confidence,
        )
        points = [
            (int(c * 1000), len(rows), count(not r.found_wrong for r in rows))
            for c, rows in reviewed_by_score.items()
        ]
        points.sort()

        def compute_accuracy(start, end):
            _, sample_counts, correct_counts = zip(*points[start : end + 1])
            return sum(correct_counts) / sum(sample_counts)

        for index, point in enumerate(points):
            yield *point, max(
                min(compute_accuracy(start, end) for end in range(index, len(points)))
                for start in range(index + 1)
            )

    def release_reviewed_invoices(self):
        first_by_key = {}
        for record in sorted(
            self.invoice_records,
            key=lambda record: (record.received_at, record.record_id),
        ):
            values = [vars(record)[field] for field in FIELDS]
            if None in values or any(
                not item or None in item.values() for item in record.line_items
            ):
                yield record.record_id, "failed", None, None, 0
            elif record.found_wrong or (
                record.found_wrong is None and InvoiceScore(vars(record)).reasons
            ):
                yield record.record_id, (
                    "rejected" if record.found_wrong else "held"
                ), None, None, 0
            else:
                key = match_key(record.vendor), match_key(record.invoice_number)
                first = first_by_key.setdefault(key, record) if all(key) else record
                status, line_count = (
                    ("released", len(record.line_items))
                    if first is record
                    else ("duplicate", 0)
                )
                cleared_by = "rules" if record.found_wrong is None else "reviewer"
                yield record.record_id, status, cleared_by, first.record_id, line_count
