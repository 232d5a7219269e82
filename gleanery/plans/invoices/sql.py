"""Independent DuckDB SQL implementation of invoice scoring on the standard tables, used to verify the Spark plans.

The queries assume that numbers are below one trillion and have at most six decimal places.
"""

_SCORED = r"""
with amounts as (
    select *, total::decimal(19, 6) as stated,
        [item.quantity::decimal(19, 6) * item.unit_price::decimal(19, 6) for item in line_items] as products,
        coalesce(len(line_items), 0) as items
    from invoice_records
),
summed as (
    select *, case when list_count(products) = items then round(list_sum(products), 2) end as summed from amounts
),
reconciled as (
    select *,
        case when stated is not null and summed is not null then
            stated > 0 and 10 * (stated - summed) between -greatest(summed, 1) and greatest(summed, stated)
        end as reconciles
    from summed
),
scores as (
    select *,
        case when regexp_full_match(invoice_number, '[A-Za-z0-9][A-Za-z0-9-]*[0-9][A-Za-z0-9-]*') then 1
            when invoice_number != '' then 0.6 else 0 end::double as number_score,
        case when regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d') then 1
            when invoice_date != '' then 0.4 else 0 end::double as date_score,
        case when regexp_matches(vendor, '(?s)[^\pZ\t-\r\x85].+[^\pZ\t-\r\x85]') then 0.95
            when vendor != '' then 0.6 else 0 end::double as vendor_score,
        case when regexp_full_match(currency, '[A-Z]{3}') then 1
            when currency != '' then 0.5 else 0 end::double as currency_score,
        case when total is null then 0 when reconciles then 1
            when not reconciles then 0.3 else 0.7 end::double as total_score,
        case when items = 0 then 0.3
            when summed is not null and len([item for item in line_items if item.description != '']) = items then 1
            else 0.6 end::double as items_score
    from reconciled
),
scored as (
    select *, round(
        (1.5 * (number_score + total_score) + date_score + vendor_score + 0.75 * currency_score + items_score) / 6.75, 3
    ) as confidence
    from scores
)
"""

INVOICE_RECONCILIATION = (
    f"{_SCORED} select record_id, summed::double as items_sum, reconciles from scored"
)

INVOICE_CONFIDENCE = f"""{_SCORED}
select record_id, number_score, date_score, vendor_score, currency_score, total_score, items_score, confidence
from scored
"""

REVIEW_THRESHOLD_SWEEP = f"""{_SCORED},
routed as (
    select percent, found_wrong,
        least(number_score, date_score, vendor_score, currency_score, total_score, items_score) <= 0.5
            or round(confidence * 1000) < percent * 10 as flagged
    from range(80, 101) thresholds(percent) left join scored on true
)
select percent::int as threshold_pct,
    count(*) filter (flagged) as needs_review, count(*) filter (not flagged) as auto_approved,
    count(*) filter (flagged and found_wrong) as wrong_caught,
    count(*) filter (not flagged and found_wrong) as wrong_approved,
    count(*) filter (flagged and not found_wrong) as needless_reviews
from routed group by percent
"""
