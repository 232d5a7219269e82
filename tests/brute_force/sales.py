"""Brute-force reference implementations of the sales queries. Each query method returns the expected rows for the query of the same name."""

import csv
import datetime as dt
import io
import re
from collections import Counter
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from statistics import median
from types import SimpleNamespace

from tests.brute_force.common import (
    Tables,
    count,
    extend,
    group,
    match_key,
    month_start,
    select_columns,
    parse_plain_number,
    round_half_up,
    normalize_whitespace,
    multiply_or_none,
)

CELL_COLUMNS = (
    "order_id customer_name email order_date product quantity unit_price country"
)
MONEY_COLUMNS = "currency price converted total"
SALE_COLUMNS = f"order_id customer_name email day product units {MONEY_COLUMNS} country source_file"
DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%d.%m.%Y",
    "%d/%m/%Y",
    "%d-%m-%Y",
    "%m/%d/%Y",
    "%b %d %Y",
    "%B %d %Y",
]


def parse_date(text, date_format):
    try:
        return (
            dt.datetime.strptime(text, date_format).date()
            if text.isascii() and not re.search("[-./] ", text)
            else None
        )
    except ValueError:
        return None


def parse_date_any_format(text):
    candidates = [
        (parse_date(text, date_format), format_no)
        for format_no, date_format in enumerate(DATE_FORMATS, 1)
    ]
    return next((candidate for candidate in candidates if candidate[0]), (None, None))


def parse_integer(text):
    value = parse_plain_number(normalize_whitespace(text))
    return int(value) if value is not None and value.denominator == 1 else None


def parse_amount(text):
    numeric_text = re.sub("[^0-9.,-]", "", text or "")
    separators = [char for char in numeric_text if char in ".,"]
    decimal_sep = (
        separators[-1]
        if len(set(separators)) == 2 or re.search(r",\d\d?$", numeric_text)
        else "."
    )
    return round_half_up(
        parse_plain_number(
            numeric_text.replace({".": ",", ",": "."}[decimal_sep], "").replace(
                decimal_sep, "."
            )
        )
    )


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (left != right), prev_costs[j + 1] + 1, costs[j] + 1
                )
            )
    return costs[-1]


def parse_export(content):
    text = content.removeprefix("\ufeff")
    header_line = re.split("[\r\n]", text)[0]
    delimiter = max(",;\t|", key=re.sub('"[^"]*"', "", header_line).count)
    records = csv.reader(
        io.StringIO(text, newline=""), delimiter=delimiter, skipinitialspace=True
    )
    return header_line, delimiter, [record for record in records if record]


def feed(row):
    return row.source_file.split("-")[0]


def outcome_counts(rows):
    outcomes = Counter(row.outcome for row in rows)
    return len(rows), outcomes["clean"], outcomes["rejected"], outcomes["duplicate"]


def total_revenue(rows):
    return sum((row.total for row in rows if row.outcome == "clean"), Fraction(0))


class SalesReference(Tables):
    def lookup(self, kind):
        entries = sorted(self.name_aliases, key=lambda entry: entry.entry_no)
        return {
            match_key(entry.spelling): entry.canonical
            for entry in entries
            if entry.kind == kind
        }

    @cached_property
    def rates(self):
        return {row.currency: Fraction(row.rate_to_usd) for row in self.fx_rates}

    def run(
        self, raw_rows, rates, min_quantity=1, email_pattern=r"[^@ ]+@[^@ ]+\.[^@ ]+"
    ):
        countries = self.lookup("country")
        rules = {
            (rule.kind, rule.subject): rule.currency for rule in self.currency_rules
        }
        rows, first_by_key = [], {}
        for raw in sorted(raw_rows, key=lambda raw: (raw.source_file, raw.row_no)):
            row = extend(
                raw,
                raw=raw,
                customer_name=normalize_whitespace(raw.customer_name),
                product=normalize_whitespace(raw.product),
            )
            row.order_id, row.email = (
                normalize_whitespace(raw.order_id) or "(blank)",
                normalize_whitespace(raw.email).lower(),
            )
            row.email_valid = bool(re.fullmatch(email_pattern, row.email))
            country_matched = match_key(raw.country) in countries
            row.country = (
                countries[match_key(raw.country)]
                if country_matched
                else normalize_whitespace(raw.country).title()
            )
            row.country_status = (
                "matched"
                if country_matched
                else "unrecognized" if row.country else "blank"
            )
            row.day, row.format_no = parse_date_any_format(
                normalize_whitespace(raw.order_date)
            )
            row.units, row.price = parse_integer(raw.quantity), parse_amount(
                raw.unit_price
            )
            row.currency = rules.get(("feed", feed(raw)), "USD")
            if row.currency == "LOCAL":
                row.currency = rules.get(("country", row.country), "USD")
            row.converted = round_half_up(
                multiply_or_none(row.price, rates.get(row.currency))
            )
            row.total = multiply_or_none(row.converted, row.units)
            row.issues = [
                issue[1:]
                for issue in self.possible_issues(row, min_quantity)
                if issue[0]
            ]
            row.reasons = "; ".join(issue[0] for issue in row.issues if issue[0])
            row.valid, row.outcome = not row.reasons, "rejected"
            if row.valid:
                row.kept = first_by_key.setdefault(
                    (row.customer_name, row.product, row.day, row.units, row.converted),
                    row,
                )
                row.outcome = "clean" if row.kept is row else "duplicate"
            rows.append(row)
        return rows

    @staticmethod
    def possible_issues(row, min_quantity):
        date_text, quantity_text, price_text = (
            normalize_whitespace(cell)
            for cell in (row.raw.order_date, row.raw.quantity, row.raw.unit_price)
        )
        missing_rate = row.price is not None and row.converted is None
        below_minimum = row.units is not None and row.units < min_quantity
        return [
            (
                not row.customer_name,
                "missing customer_name",
                "customer_name",
                "missing customer name",
            ),
            (not row.email, "missing email", "email", "missing email"),
            (
                row.email and not row.email_valid,
                "invalid email",
                "email",
                f"invalid email '{row.email}'",
            ),
            (
                row.country_status == "unrecognized",
                None,
                "country",
                f"unrecognized country '{normalize_whitespace(row.raw.country)}'",
            ),
            (not date_text, "missing date", "order_date", "missing date"),
            (
                date_text and not row.day,
                "unparseable date",
                "order_date",
                f"unparseable date '{date_text}'",
            ),
            (
                row.units is None,
                "invalid quantity",
                "quantity",
                f"non-numeric quantity '{quantity_text}'",
            ),
            (
                below_minimum,
                "quantity below minimum",
                "quantity",
                f"quantity {row.units} below minimum {min_quantity}",
            ),
            (
                row.price is None,
                "invalid unit_price",
                "unit_price",
                f"unparseable amount '{price_text}'",
            ),
            (
                missing_rate,
                "missing FX rate",
                "unit_price",
                f"no FX rate for currency '{row.currency}'",
            ),
        ]

    @cached_property
    def rows(self):
        return self.run(self.order_rows, self.rates)

    def having(self, outcome):
        return [row for row in self.rows if row.outcome == outcome]

    @cached_property
    def files(self):
        header_aliases, files = self.lookup("header"), []
        for file in sorted(
            self.export_files, key=lambda file: (file.received_at, file.source_file)
        ):
            if file.source_file.endswith(".csv"):
                header_line, delimiter, records = parse_export(file.content)
                header = records[0] if records else []
                keys = [match_key(cell) for cell in header]
                layout = {
                    "line": header_line,
                    "delimiter": delimiter,
                    "header": header,
                    "keys": keys,
                }
                files.append(
                    extend(
                        file,
                        **layout,
                        roles=[header_aliases.get(key) for key in keys],
                        records=records[1:],
                    )
                )
        return files

    @cached_property
    def file_rows(self):
        rows = []
        for file in self.files:
            for row_no, record in enumerate(file.records, 1):
                values_by_column = {
                    column: cell
                    for column, cell in reversed(list(zip(file.roles, record)))
                    if cell
                }
                cells = {
                    column: values_by_column.get(column, "")
                    for column in CELL_COLUMNS.split()
                }
                rows.append(
                    SimpleNamespace(
                        source_file=file.source_file, row_no=row_no, **cells
                    )
                )
        return self.run(rows, self.rates)

    def alias_lookup(self):
        groups = group(
            self.name_aliases, lambda entry: (entry.kind, match_key(entry.spelling))
        )
        return [
            (
                kind,
                key,
                self.lookup(kind)[key],
                len(entries),
                len({entry.canonical for entry in entries}) > 1,
            )
            for (kind, key), entries in groups.items()
        ]

    def csv_sniff_delimiters(self):
        return [
            (f.source_file, f.content.startswith("\ufeff"), f.line, f.delimiter)
            for f in self.files
        ]

    def csv_header_mapping(self):
        return [
            (
                f.source_file,
                i + 1,
                f.header[i],
                f.keys[i],
                column,
                column is not None and column in f.roles[:i],
            )
            for f in self.files
            for i, column in enumerate(f.roles)
        ]

    def csv_read_conformed(self):
        return select_columns(
            [row.raw for row in self.file_rows], f"source_file row_no {CELL_COLUMNS}"
        )

    def csv_malformed_rows(self):
        for file in self.files:
            expected = len(file.header)
            for row_no, actual in enumerate(map(len, file.records), 1):
                if actual != expected:
                    yield file.source_file, row_no, expected, actual, f"too {'few' if actual < expected else 'many'} cells"

    def csv_layout_drift(self):
        def diff_columns(left, right):
            return ",".join(sorted(set(left.roles) - set(right.roles) - {None}))

        return [
            (
                new.source_file,
                feed_name,
                old.source_file,
                old.delimiter != new.delimiter,
                diff_columns(old, new),
                diff_columns(new, old),
            )
            for feed_name, files in group(
                [file for file in self.files if file.header], feed
            ).items()
            for old, new in pairwise(files)
            if (old.delimiter, old.keys) != (new.delimiter, new.keys)
        ]

    def csv_resent_files(self):
        by_content = group(
            self.files,
            lambda f: f.content.removeprefix("\ufeff")
            .replace("\r\n", "\n")
            .rstrip("\n"),
        )
        return [
            (file.source_file, files[0].source_file, len(files))
            for content, files in by_content.items()
            for file in files[1:]
            if "\n" in content
        ]

    def csv_file_manifest(self):
        by_file = group(self.file_rows, lambda row: row.source_file)
        for file in self.files:
            rows = by_file[file.source_file]
            issue_count = sum(
                len(row.issues) + (row.outcome == "duplicate") for row in rows
            )
            yield file.source_file, *outcome_counts(rows), issue_count, total_revenue(
                rows
            )

    def clean_export_folder(self):
        return select_columns(
            [row for row in self.file_rows if row.outcome == "clean"],
            f"{SALE_COLUMNS} row_no",
        )

    def order_text_fields(self):
        return select_columns(
            self.rows, "raw_id order_id customer_name product email email_valid"
        )

    def order_countries(self):
        return select_columns(self.rows, "raw_id country country_status")

    def order_dates(self):
        return select_columns(self.rows, "raw_id day format_no")

    def order_quantities(self):
        return [
            (
                row.raw_id,
                row.units,
                (
                    "invalid"
                    if row.units is None
                    else "ok" if row.units > 0 else "below_minimum"
                ),
            )
            for row in self.rows
        ]

    def order_amounts(self):
        return select_columns(self.rows, "raw_id price")

    def order_usd_amounts(self):
        return select_columns(self.rows, f"raw_id {MONEY_COLUMNS}")

    def order_validation(self):
        return select_columns(self.rows, "raw_id valid reasons")

    @cached_property
    def published(self):
        non_null_rates = [
            rate for rate in self.fx_history if rate.rate_to_usd is not None
        ]
        return group(
            sorted(
                non_null_rates, key=lambda rate: (rate.rate_date, rate.published_at)
            ),
            lambda rate: rate.currency,
        )

    def order_dated_fx(self):
        for row in self.rows:
            if row.day and row.price is not None:
                as_of_rates = [
                    rate
                    for rate in self.published.get(row.currency, [])
                    if rate.rate_date <= row.day
                ]
                rate_date, rate = (
                    (as_of_rates[-1].rate_date, as_of_rates[-1].rate_to_usd)
                    if as_of_rates
                    else (None, None)
                )
                price = round_half_up(multiply_or_none(row.price, rate))
                yield row.raw_id, row.day, row.currency, rate_date, rate, price, multiply_or_none(
                    price, row.units
                )

    def orders_clean(self):
        ordered = sorted(self.having("clean"), key=lambda row: (row.day, row.order_id))
        return select_columns(
            [extend(row, sort_no=sort_no) for sort_no, row in enumerate(ordered, 1)],
            f"raw_id sort_no {SALE_COLUMNS}",
        )

    def orders_rejected(self):
        return select_columns(self.having("rejected"), f"raw_id {SALE_COLUMNS} reasons")

    def order_duplicates(self):
        for row in self.having("duplicate"):
            duplicate, original = select_columns(
                [row, row.kept], "raw_id source_file order_id"
            )
            yield *duplicate, *original, (
                "re-export" if row.order_id == row.kept.order_id else "restated"
            )

    def order_issue_log(self):
        actions = {"customer_name": "flagged", "country": "title-cased as-is"}
        issues = [
            (row, *issue[1:], actions.get(issue[1], "rejected"))
            for row in self.rows
            for issue in row.issues
        ]
        duplicate_issue = (
            "(row)",
            "duplicate order",
            "removed (kept first occurrence)",
        )
        issues += [(row, *duplicate_issue) for row in self.having("duplicate")]
        return [
            (issue_no, row.raw_id, row.source_file, row.order_id, *details)
            for issue_no, (row, *details) in enumerate(issues, 1)
        ]

    def order_run_summary(self):
        file_count = len({row.source_file for row in self.rows})
        return [
            (
                file_count,
                *outcome_counts(self.rows),
                len(self.order_issue_log()),
                total_revenue(self.rows),
            )
        ]

    def order_run_report(self):
        *counts, total = self.order_run_summary()[0]
        dollars, cents = divmod(int(abs(total) * 100), 100)
        values = [*counts, f"{'-' * (total < 0)}{dollars:,}.{cents:02d}"]
        labels = "Source files merged|Rows read (raw)|Rows clean|Rows rejected|Duplicates removed|Issues logged"
        lines = ["=" * 64, " RUN REPORT", "=" * 64]
        lines += [
            f" {label:20}: {value}"
            for label, value in zip([*labels.split("|"), "Total revenue (USD)"], values)
        ]
        lines += [
            "-" * 64,
            " Issue log (data quality problems found and how they were handled):",
            "-" * 64,
        ]
        lines += [
            " {0:2}. [{2}] order {3} / {4}: {5} -> {6}".format(*issue)
            for issue in self.order_issue_log()
        ]
        return enumerate([*lines, "=" * 64], 1)

    def orders_custom_config(self):
        eur_rate = self.rates.get("EUR", 0)
        rates = (
            {currency: rate / eur_rate for currency, rate in self.rates.items()}
            if eur_rate > 0
            else {}
        )
        rows = self.run(
            self.order_rows, rates, 2, r"[a-z0-9._-]+@[a-z0-9.-]+\.[a-z]{2,}"
        )
        return select_columns(rows, "raw_id outcome reasons converted total")

    def merge_export_batches(self):
        for occurrences in group(
            [row for row in self.rows if row.valid], lambda row: row.kept.raw_id
        ).values():
            first_month = min(month_start(row.received_at) for row in occurrences)
            yield *select_columns(occurrences, f"raw_id {SALE_COLUMNS}")[0], len(
                occurrences
            ), first_month.replace(month=(first_month.month - 1) // 3 * 3 + 1)

    @cached_property
    def rows_with_added_rates(self):
        latest_rates = {
            currency: rates[-1].rate_to_usd
            for currency, rates in self.published.items()
        }
        return self.run(self.order_rows, {**latest_rates, **self.rates})

    def reprocess_rejected_orders(self):
        reprocessed = [
            new
            for old, new in zip(self.rows, self.rows_with_added_rates)
            if not old.valid
        ]
        return select_columns(reprocessed, "raw_id outcome reasons converted total")

    def feed_quality_scorecard(self):
        for key, rows in group(
            self.rows, lambda row: (feed(row), month_start(row.received_at))
        ).items():
            counts = outcome_counts(rows)
            cross_feed_duplicates = count(
                row.valid and feed(row.kept) != feed(row) for row in rows
            )
            yield *key, len(
                {row.source_file for row in rows}
            ), *counts, cross_feed_duplicates, counts[2] / len(rows)

    def reject_reason_breakdown(self):
        exploded_rows = [
            extend(row, reason=reason)
            for row in self.having("rejected")
            for reason in row.reasons.split("; ")
        ]
        for key, rows in group(
            exploded_rows, lambda row: (feed(row), row.reason)
        ).items():
            single_reason_rows = [row for row in rows if row.reason == row.reasons]
            yield *key, len(rows), len(single_reason_rows), Fraction(
                sum(max(row.total or 0, 0) for row in single_reason_rows)
            ), rows[0].raw_id

    def revenue_by_country_month(self):
        clean_rows = self.having("clean")
        rollup_groups = {
            **group(
                clean_rows, lambda row: ("month", row.country, row.day.isoformat()[:7])
            ),
            **group(clean_rows, lambda row: ("country", row.country, "(all)")),
            ("all", "(all)", "(all)"): clean_rows,
        }
        for key, rows in rollup_groups.items():
            yield *key, len(rows), len({r.customer_name for r in rows}), sum(
                r.units for r in rows
            ), total_revenue(rows)

    def order_id_conflicts(self):
        for key, rows in group(
            self.having("clean"), lambda row: (feed(row), row.order_id)
        ).items():
            if len(rows) > 1 and key[1] != "(blank)":
                dates = [row.day for row in rows]
                yield *key, len(rows), len({row.customer_name for row in rows}), min(
                    dates
                ), max(dates), total_revenue(rows)

    def near_duplicate_orders(self):
        clean_rows = self.having("clean")
        candidate_groups = group(
            clean_rows,
            lambda row: (
                row.customer_name.lower(),
                row.product.lower(),
                row.units,
                row.converted,
            ),
        )
        for rows in candidate_groups.values():
            for index, row in enumerate(rows):
                if matches := [
                    other
                    for other in rows[:index]
                    if abs((row.day - other.day).days) <= 2
                ]:
                    yield row.raw_id, matches[0].raw_id, len(matches), (
                        row.day - matches[0].day
                    ).days, row.total

    def order_price_outliers(self):
        for product, rows in group(
            self.having("clean"), lambda row: row.product
        ).items():
            prices = [row.converted for row in rows if row.converted > 0]
            if product and len(prices) >= 5:
                median_price = median(prices)
                for row in rows:
                    if not median_price / 10 < row.converted < median_price * 10:
                        yield row.raw_id, product, row.converted, median_price, (
                            "high" if row.converted > median_price else "low"
                        )

    def order_repair_log(self):
        for row in self.having("clean"):
            whole, cents = divmod(abs(int(row.price * 100)), 100)
            cleaned = {
                "order_id": (row.order_id, "blank id"),
                "customer_name": (row.customer_name, None),
                "email": (row.email, "lower case"),
                "order_date": (row.day.isoformat(), "date format"),
                "product": (row.product, None),
                "quantity": (str(row.units), "number format"),
                "unit_price": (
                    f"{'-' * (row.price < 0)}{whole}.{cents:02}",
                    "number format",
                ),
                "country": (
                    row.country,
                    "alias" if row.country_status == "matched" else "title case",
                ),
            }
            for column, (clean_value, repair) in cleaned.items():
                if (raw_value := getattr(row.raw, column) or "") != clean_value:
                    repair = (
                        "white space"
                        if normalize_whitespace(raw_value) == clean_value
                        else repair
                    )
                    yield row.raw_id, column, row.source_file, row.row_no, raw_value, clean_value, repair

    def infer_feed_currency(self):
        configured_feeds = {
            rule.subject for rule in self.currency_rules if rule.kind == "feed"
        }
        rows = [
            row
            for row in self.having("clean")
            if row.product and row.price > 0 and row.converted > 0
        ]
        baseline_sales = group(
            [row for row in rows if feed(row) in configured_feeds],
            lambda row: row.product,
        )
        median_prices = {
            product: median(row.converted for row in sales)
            for product, sales in baseline_sales.items()
        }
        for feed_name, sales in group(
            [
                r
                for r in rows
                if feed(r) not in configured_feeds and r.product in median_prices
            ],
            feed,
        ).items():
            implied_rate = median(
                median_prices[row.product] / row.price for row in sales
            )
            distances = [
                (max(r, implied_rate) / min(r, implied_rate), code)
                for code, r in self.rates.items()
                if r > 0
            ]
            yield feed_name, len(sales), float(implied_rate), min(
                distances, default=(0, None)
            )[1]

    def customer_identity_clusters(self):
        pairs = {
            (row.customer_name.lower(), row.email)
            for row in self.rows
            if row.customer_name and row.email_valid
        }
        by_name = group(pairs, lambda pair: pair[0])
        by_email = group(pairs, lambda pair: pair[1])
        for name in by_name:
            names, prev_size = {name}, 0
            while len(names) > prev_size:
                prev_size, emails = len(names), {
                    email for linked_name in names for _, email in by_name[linked_name]
                }
                names = {
                    linked_name
                    for email in emails
                    for linked_name, _ in by_email[email]
                }
            yield name, min(names), len(names), len(emails)

    def ambiguous_date_audit(self):
        for source_file, rows in group(
            self.order_rows, lambda row: row.source_file
        ).items():
            date_pairs = [
                [
                    parse_date(normalize_whitespace(row.order_date), date_format)
                    for date_format in ("%d/%m/%Y", "%m/%d/%Y")
                ]
                for row in rows
            ]
            if any(map(any, date_pairs)):
                dmy_count = count(d and not m for d, m in date_pairs)
                mdy_count = count(m and not d for d, m in date_pairs)
                ambiguous_count = count(d and m and d != m for d, m in date_pairs)
                inferred_format = (
                    "month_first"
                    if mdy_count > dmy_count
                    else "day_first" if dmy_count > mdy_count else "unknown"
                )
                yield source_file, dmy_count, mdy_count, ambiguous_count, inferred_format, ambiguous_count * (
                    mdy_count > dmy_count
                )

    def country_alias_suggestions(self):
        aliases = {
            key: label for key, label in self.lookup("country").items() if len(key) >= 4
        }
        unmatched_counts = Counter(
            match_key(row.raw.country)
            for row in self.rows
            if row.country_status == "unrecognized"
        )
        for key, row_count in unmatched_counts.items():
            distance, alias = min(
                ((edit_distance(key, alias), alias) for alias in aliases),
                default=(3, None),
            )
            yield key, row_count, *(
                (alias, distance, aliases[alias])
                if distance <= 2 and len(key) >= 4
                else [None] * 3
            )

    def frequent_unparseable_values(self):
        invalid_values = {
            "email": [row.email for row in self.rows if not row.email_valid],
            "order_date": [
                normalize_whitespace(row.raw.order_date)
                for row in self.rows
                if row.day is None
            ],
            "quantity": [
                normalize_whitespace(row.raw.quantity)
                for row in self.rows
                if row.units is None
            ],
            "unit_price": [
                normalize_whitespace(row.raw.unit_price)
                for row in self.rows
                if row.price is None
            ],
        }
        for column, values in invalid_values.items():
            counts = Counter(filter(None, values))
            yield from (
                (column, value, counts.total(), n)
                for value, n in counts.items()
                if n * 100 >= counts.total()
            )

    def stream_feed_quality(self):
        with_event_time = [
            extend(row, at=row.exported_at or row.received_at) for row in self.rows
        ]
        for key, rows in group(
            with_event_time, lambda row: (feed(row), row.at.date())
        ).items():
            rejected_count = count(not row.valid for row in rows)
            late_count = count(
                row.received_at - row.at > dt.timedelta(hours=24) for row in rows
            )
            yield *key, len(rows), rejected_count, late_count, rejected_count / len(
                rows
            )
