"""DuckDB SQL versions of the core sales queries over the standard tables, used to cross-check the Spark plans."""


def _normalize_whitespace(cell: str) -> str:
    return (
        rf"trim(regexp_replace(coalesce({cell}, ''), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ')"
    )


# DuckDB has no NFKD normalization. Normalizing accents, spaces and full-width forms is enough for country names.
_FULL_WIDTH = {
    chr(code + 0xFEE0): chr(code) for code in range(128) if chr(code).isalnum()
}


def _match_key(cell: str) -> str:
    folded = f"strip_accents(translate({cell}, '{''.join(_FULL_WIDTH)}', '{''.join(_FULL_WIDTH.values())}'))"
    normalized = rf"regexp_replace(coalesce({folded}, ''), '\p{{Zs}}', ' ', 'g')"
    ascii_only = rf"regexp_replace({normalized}, '[^\x00-\x7f]', '', 'g')"
    return f"trim(regexp_replace(lower({ascii_only}), '[^a-z0-9]+', ' ', 'g'))"


ALIAS_LOOKUP = f"""
select kind, {_match_key("spelling")} as match_key, arg_max(canonical, entry_no) as canonical,
    count(*) as entries, count(distinct canonical) > 1 as conflicting
from name_aliases group by all
"""

_OUTCOMES = rf"""
with aliases as ({ALIAS_LOOKUP}),
tidied as (
    select raw_id, source_file, row_no, received_at, split_part(source_file, '-', 1) as feed,
        coalesce(nullif({_normalize_whitespace("order_id")}, ''), '(blank)') as order_id,
        {_normalize_whitespace("customer_name")} as customer_name, lower({_normalize_whitespace("email")}) as email, {_normalize_whitespace("product")} as product,
        {_normalize_whitespace("order_date")} as date_text, {_normalize_whitespace("quantity")} as quantity_text, {_normalize_whitespace("country")} as country_text,
        {_match_key("country")} as match_key, regexp_replace(unit_price, '[^0-9.,-]', '', 'g') as digits
    from order_rows
),
spelled as (
    select *,
        case when regexp_matches(digits, ',\d\d?$') or regexp_matches(digits, '\..*,[^.]*$')
            then replace(replace(digits, '.', ''), ',', '.') else replace(digits, ',', '') end as price_text,
        case when regexp_full_match(quantity_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            then try_cast(quantity_text as double) end as number,
        try_strptime(date_text, ['%Y-%m-%d', '%Y/%m/%d'])::date as year_first,
        try_strptime(date_text, ['%d.%m.%Y', '%d/%m/%Y', '%d-%m-%Y', '%m/%d/%Y', '%b %d %Y', '%B %d %Y'])::date
            as year_last
    from tidied
),
parsed as (
    select spelled.*,
        regexp_full_match(email, '[^@ ]+@[^@ ]+\.[^@ ]+') as email_valid,
        case when contains(date_text, '0000') then null
            when regexp_matches(date_text, '^\d{{4}}') then year_first
            when regexp_matches(date_text, '\d{{4}}$') then year_last end as order_date,
        case when number = floor(number) and abs(number) < 1e15 then number::bigint end as quantity,
        case when regexp_full_match(price_text, '-?(0*\d{{1,15}}(\.\d*)?|\.\d+)')
            then price_text::decimal(20, 2) end as price,
        coalesce(canonical, array_to_string(
            [upper(run[1]) || lower(run[2:]) for run in regexp_extract_all(country_text, '\pL+|\PL+')], ''), ''
        ) as country,
        case when canonical is not null then 'matched' when country_text = '' then 'blank' else 'unrecognized' end
            as country_status
    from spelled left join aliases on kind = 'country' and aliases.match_key = spelled.match_key
),
located as (
    select parsed.*,
        coalesce(if(by_feed.currency = 'LOCAL', by_country.currency, by_feed.currency), 'USD') as currency_original
    from parsed
    left join currency_rules by_feed on by_feed.kind = 'feed' and by_feed.subject = feed
    left join currency_rules by_country on by_country.kind = 'country' and by_country.subject = country
),
judged as (
    select located.*, round(price * rate_to_usd, 2) as converted, converted * quantity as total,
        price::double as unit_price_original, converted::double as unit_price_usd, total::double as line_total_usd,
        concat_ws('; ',
            case when customer_name = '' then 'missing customer_name' end,
            case when email = '' then 'missing email' when not email_valid then 'invalid email' end,
            case when date_text = '' then 'missing date' when order_date is null then 'unparseable date' end,
            case when quantity is null then 'invalid quantity' when quantity < 1 then 'quantity below minimum' end,
            case when price is null then 'invalid unit_price' when rate_to_usd is null then 'missing FX rate' end
        ) as reject_reasons
    from located left join fx_rates on currency = currency_original
),
outcomes as (
    select *, first(raw_id) over sale as kept_raw_id, first(source_file) over sale as kept_source_file,
        first(order_id) over sale as kept_order_id,
        case when reject_reasons != '' then 'rejected' when kept_raw_id = raw_id then 'clean' else 'duplicate' end
            as outcome
    from judged
    window sale as (
        partition by reject_reasons, customer_name, product, order_date, quantity, converted
        order by source_file, row_no
    )
)
"""
_MONEY = "currency_original, unit_price_original, unit_price_usd, line_total_usd"
_SALE = f"order_id, customer_name, email, order_date, product, quantity, {_MONEY}, country, source_file"
_COUNTS = """count(*) as rows_in, count(*) filter (outcome = 'clean') as rows_clean,
    count(*) filter (outcome = 'rejected') as rows_rejected,
    count(*) filter (outcome = 'duplicate') as duplicates_removed"""

ORDER_TEXT_FIELDS = f"{_OUTCOMES} select raw_id, order_id, customer_name, product, email, email_valid from outcomes"

ORDER_COUNTRIES = (
    f"{_OUTCOMES} select raw_id, country, country_status as status from outcomes"
)

ORDER_AMOUNTS = f"{_OUTCOMES} select raw_id, unit_price_original from outcomes"

ORDER_USD_AMOUNTS = f"{_OUTCOMES} select raw_id, {_MONEY} from outcomes"

ORDER_VALIDATION = f"{_OUTCOMES} select raw_id, reject_reasons = '' as valid, reject_reasons from outcomes"

ORDERS_REJECTED = f"{_OUTCOMES} select raw_id, {_SALE}, reject_reasons from outcomes where outcome = 'rejected'"

ORDER_QUANTITIES = f"""{_OUTCOMES}
select raw_id, quantity,
    case when quantity is null then 'invalid' when quantity < 1 then 'below_minimum' else 'ok' end as status
from outcomes
"""

ORDERS_CLEAN = f"""{_OUTCOMES}
select raw_id, row_number() over (order by order_date, order_id, source_file, row_no) as sort_no, {_SALE}
from outcomes where outcome = 'clean'
"""

ORDER_DUPLICATES = f"""{_OUTCOMES}
select raw_id, source_file, order_id, kept_raw_id, kept_source_file, kept_order_id,
    if(order_id = kept_order_id, 're-export', 'restated') as kind
from outcomes where outcome = 'duplicate'
"""

ORDER_RUN_SUMMARY = f"""{_OUTCOMES}
select count(distinct source_file) as source_files, {_COUNTS},
    coalesce(sum(len(string_split(reject_reasons, '; '))) filter (outcome = 'rejected'), 0)::bigint
        + count(*) filter (country_status = 'unrecognized') + duplicates_removed as issues_logged,
    coalesce(sum(total) filter (outcome = 'clean'), 0)::double as total_revenue_usd
from outcomes
"""

FEED_QUALITY_SCORECARD = f"""{_OUTCOMES}
select feed, date_trunc('month', make_timestamp(epoch_us(received_at)))::date as month_start,
    count(distinct source_file) as files, {_COUNTS},
    count(*) filter (outcome = 'duplicate' and split_part(kept_source_file, '-', 1) != feed) as cross_feed_duplicates,
    rows_rejected / rows_in as reject_rate
from outcomes group by feed, month_start
"""

REVENUE_BY_COUNTRY_MONTH = f"""{_OUTCOMES},
sales as (select *, country as place, strftime(order_date, '%Y-%m') as month from outcomes where outcome = 'clean')
select ['month', 'country', 'all'][1 + grouping(place) + grouping(month)] as level,
    coalesce(place, '(all)') as country, coalesce(month, '(all)') as order_month,
    count(*) as sale_count, count(distinct customer_name) as customers,
    coalesce(sum(quantity), 0)::bigint as units, coalesce(sum(total), 0)::double as revenue_usd
from sales group by rollup (place, month)
"""

ORDER_ID_CONFLICTS = f"""{_OUTCOMES}
select feed, order_id, count(*) as sale_count, count(distinct customer_name) as customers,
    min(order_date) as first_date, max(order_date) as last_date, sum(total)::double as revenue_usd
from outcomes where outcome = 'clean' and order_id != '(blank)' group by all having count(*) > 1
"""
