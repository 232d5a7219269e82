"""Small input tables of edge-case rows, each with one hot key.

All names, addresses, pages and model responses are synthetic test data, and much of the text is
intentionally malformed.
"""

import csv
import datetime as dt
import io
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
NEW_YEAR = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)

# (typical values, edge cases) for each column of a sales row.
CELLS = {
    "order_id": (["7", "007", "A-1", "a-1", "10"], ["(blank)", "😀", "\uffee"]),
    "customer_name": (
        ["Ana Ruiz", "ANA RUIZ", " Ana\xa0 Ruiz", "Bo Li", "Żak"],
        ["ΟΔΟΣ", "İpek", "x\x1fy", "a\nb"],
    ),
    "email": (
        ["a@x.example", " B@X.example", "c+d@y.test"],
        ["a@@x.example", "a@x", "a b@x.test", "@x.test", "é@é.é"],
    ),
    "order_date": (
        [
            "2025-03-04",
            "4/3/2025",
            "03/14/2025",
            "5.3.2025",
            "MAR 6 2025",
            "march\t07 2025",
            "2025/3/9",
            "31-12-2024",
        ],
        [
            "0000-01-01",
            "0001-1-1",
            "9999-12-31",
            "2025-02-29",
            "2025-001-05",
            "13/13/2025",
        ]
        + ["Sept 4 2025", "May 1, 2025"],
    ),
    "product": (
        ["Lamp", "lamp", 'Café 27"', "Nut, bolt; set|x"],
        ["収納 " * 400, "\\"],
    ),
    "quantity": (
        ["1", "2", "2.0", "+2"],
        [
            "0",
            "-3",
            "6.",
            ".5",
            "1e1",
            "15E-1",
            "1,000",
            "5d",
            "NaN",
            "inf",
            "1e15",
            "0e99",
            "1e-400",
            "٣",
            "9" * 15,
        ]
        + ["1." + "0" * 40 + "1", "0" * 30 + "7", "1_0"],
    ),
    "unit_price": (
        ["$10.00", "10,00 €", "9.14", "1.299,005", "0.125"],
        [
            "2,450",
            "2.450",
            "1e3",
            ".5",
            "1,234,56",
            "1.250.000",
            "12.50-",
            "-0.005",
            "0",
            "free",
            "-",
            "1,2.3,4",
        ]
        + [
            "9" * 15 + ".999",
            "1" + "0" * 15,
            "0.00" + "4" + "9" * 50,
            "1.2,345",
            "5,",
            "CHF5",
            "EURO £5",
        ],
    ),
    "country": (
        ["US", "ＪＰＮ", "Viet-Nam", "ÖSTERREICH", "Aus."],
        [
            "timor-leste",
            "zone 4b",
            "日本",
            "Jappan",
            "Austrla",
            "côte d'IVOIRE",
            "ßa ǆa",
            "ﬁnland",
            "Ｖｉｅｔｎａ",
            "xjapanx",
        ],
    ),
}
FEEDS = ["us", "eu", "asia", "alps", "popup", "Émile"]
HEADERS = [
    "Order No.",
    "KUNDE",
    "e-mail",
    "Créé le",
    "Item, name",
    "Amount",
    "price",
    "Land",
]

# (typical values, edge cases) for product card attributes, invoice lines and invoice payments.
CARD_ATTRIBUTES = {
    "class": (["product"], ["Product", "product sale", " product", "pro&#100;uct"]),
    "data-name": (
        ["Lamp", " lamp\xa0", "Nut &amp;  Bolt"],
        ["", "a > b\n", "&#x1F600;&#150;&#0;&trade;&no;"],
    ),
    "data-price": (
        ["10", "10.00", "9.995", "1,299.5"],
        ["", "$3", "-1", "0", "1e2", "4,5", "9" * 16],
    ),
    "data-currency": (["usd", " EUR "], ["", "xau", "chf"]),
    "data-stock": (["yes", " In Stock"], ["no", "in-stock", "TRUE", "1"]),
    "data-rating": (["4.5", "3"], ["new", ""]),
}
INVOICE_LINES = [
    (
        ["Invoice # : A-17", "INVOICE\xa0-\n204"],
        ["invoice pending", "Reinvoice7x9", "Invoice 5"],
    ),
    (
        ["Date: 2025-02-03T10", "Date Sept. 4, 2025"],
        ["Updated February 30 2025", "Date: ?", "Date 3/4/25"],
    ),
    (["From: Oak & Elm ", "SELLER\n\nÉlan\u2028Ltd"], ["vendor-x", "no sender"]),
    (
        ["2 x Lamp @ $10.00", "\t2\xa0X Nut @ Bolt @10 each"],
        ["2 x a @ 1.2.3", "2 x a @ €5", "2 x  @ ,", "2x@5"],
    ),
    (
        ["", "", "see 1 x Lamp @ 5"],
        ["1x Desk @ 0.005\x0c3 x Chair @ 1,000\x851 x y @ 5"],
    ),
    (
        ["Subtotal 99\nTotal: 21.5", "amount due, in all 20"],
        ["Total 80.00.", "total 1.809,83", "total " + "9" * 16],
    ),
    (["USD", "EUR", "£"], ["usd", "xUSD GBP_", "éEUR", "From:", "From: \n"]),
]
PAYMENTS = (
    [{"paid": True, "terms_days": None}, {"paid": False, "references": []}],
    [
        {"paid": 1},
        {},
        "yes",
        {"paid": True, "references": ["a", None]},
        {"paid": False, "terms_days": "x"},
    ],
)
NEXT_LINKS = [
    '<a rel="next" href="{}#x">',
    "<link href='{}' rel='nofollow NEXT'>",
    '<a rel=next href><a rel=next href="{}">',
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the standard input tables as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class EdgeCaseTables(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        return {name: list(getattr(self, name)()) for name in SCHEMAS}

    def mostly(self, typical, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases if self.random() < edge_case_rate else typical)

    def instant(self):
        """Return a random timestamp near midnight UTC to make ties and time zone errors likely."""
        offset = self.choice([0, 0, -1, 999_999, 10**6, 3600 * 10**6, 3600 * 10**6 + 1])
        return NEW_YEAR + dt.timedelta(
            days=self.choice([1, 31, 90, 181, 243, 300]), microseconds=offset
        )

    def sale(self):
        if self.random() < 1 / 3:
            return [
                self.choice(["7", "8"]),
                *[typical[0] for typical, _ in list(CELLS.values())[1:]],
            ]
        return [
            self.mostly(typical, [*edge_cases, None, "", " \u3000"])
            for typical, edge_cases in CELLS.values()
        ]

    def order_rows(self):
        sales = [self.sale() for _ in range(900)]
        for index, (_, edge_cases) in enumerate(CELLS.values()):
            sales += [
                [
                    value if index == i else typical[1]
                    for i, (typical, _) in enumerate(CELLS.values())
                ]
                for value in edge_cases
            ]
        names = [f"Chain {i}" for i in self.sample(range(100), 40)]
        for index, name in enumerate(names):
            sales += [
                ["1", name, f"link{email_index}@x.test", *self.sale()[3:]]
                for email_index in (index, index + 1)
            ]
        files = [f"{feed}-{day}.csv" for feed in FEEDS for day in (1, 10, 2)]
        for raw_id, row_no in enumerate(self.sample(range(len(sales)), len(sales))):
            source_file = self.mostly(files, ["plain.csv", "us-1.csv"], 0.4)
            yield raw_id, source_file, row_no, self.mostly(
                [self.instant()], [None]
            ), self.instant(), *sales[raw_id]

    def export(self, num_rows):
        header = self.mostly(
            [HEADERS],
            [[*HEADERS, "notes", "LAND"], HEADERS[:5], ["", *HEADERS[1:]]],
            0.4,
        )
        delimiter = self.choice(",;\t|")
        newline = self.choice(["\n", "\r\n", "\r"])
        field_counts = [self.mostly([len(header)], [3, 10]) for _ in range(num_rows)]
        records = [
            [*self.sale(), 'a\r\n\n"b"\n', "Japan"][:field_count]
            for field_count in field_counts
        ]
        lines = []
        for record in [header, *records]:
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerow(record)
            lines.append(
                self.mostly([""], ["  ", newline] if lines else [""])
                + buffer.getvalue().removesuffix("\r\n")
            )
        return (
            self.choice(["", "\ufeff"])
            + newline.join(lines)
            + self.choice(["", newline])
        )

    def export_files(self):
        edge_case_names = [
            "us-x.CSV",
            "us-y.csv.bak",
            "_eu.csv",
            ".eu.csv",
            "é [1]+%20 {a} 10:30.csv",
        ]
        files = {
            **{f"{self.choice(FEEDS[:3])}-{i}.csv": self.export(12) for i in range(14)},
            **{name: self.export(3) for name in edge_case_names},
            "us-big.csv": self.export(150),
            "us-empty.csv": "",
            "eu-mark-only.csv": "\ufeff",
            "eu-header-only.csv": "Land\n",
            "headeronly.csv": "Land\n",
            "eu-late-header.csv": "\n\nKunde;Land\nx;y",
            "eu-stray-quote.csv": 'Kunde, price,Land\n27" screen,  "1,5",\n \n,\n',
            "eu-sent.csv": "Land\nUS\n",
            "eu-sent-again.csv": "\ufeffLand\r\nUS\r\n\r\n",
            "us-sent-again.csv": "Land\nUS",
        }
        return [
            (file_id, name, self.instant(), content)
            for file_id, (name, content) in enumerate(files.items())
        ]

    def name_aliases(self):
        headers = [("AMOUNT", "unit_price"), *zip(HEADERS, CELLS), ("Notes", "remark")]
        countries = [
            ("US", "United States"),
            ("JPN", "Japan"),
            ("Japan", "Japan"),
            ("Việt Nam", "Vietnam"),
        ]
        countries += [
            ("AUS", "Austria"),
            ("Österreich", "Austria"),
            ("Austria", "Austria"),
            ("aus", "Australia"),
        ]
        countries += [
            ("Australia", "Australia"),
            ("Finland", "Finland"),
            ("Land", "Nowhere"),
        ]
        aliases = [("header", *alias) for alias in headers] + [
            ("country", *alias) for alias in countries
        ]
        return reversed([(i, *alias) for i, alias in enumerate(aliases)])

    def currency_rules(self):
        feeds = {
            "us": "USD",
            "eu": "EUR",
            "asia": "LOCAL",
            "alps": "CHF",
            "Japan": "GBP",
        }
        countries = {
            "Japan": "JPY",
            "Vietnam": "VND",
            "Timor-Leste": "EUR",
            "popup": "GBP",
        }
        return [("feed", *rule) for rule in feeds.items()] + [
            ("country", *rule) for rule in countries.items()
        ]

    def fx_rates(self):
        rates = {
            "USD": "1",
            "EUR": "1.0935",
            "JPY": "0.00648",
            "GBP": "1.25",
            "XAU": "999999.999999",
            "ZWL": "0",
        }
        return [(currency, Decimal(rate)) for currency, rate in rates.items()]

    def fx_history(self):
        for currency, day_offsets in {
            "EUR": [-5, 62, 65],
            "USD": [63],
            "CHF": [10, 62, 80],
            "JPY": [200],
        }.items():
            for day_offset in day_offsets:
                for hours, rate in enumerate(
                    [Decimal(self.randrange(1, 2_000_000)) / 10**6, Decimal(1), None]
                ):
                    published_at = NEW_YEAR + dt.timedelta(days=day_offset, hours=hours)
                    num_copies = self.choice([1, 2] if day_offset > 62 else [0, 2])
                    yield from [
                        (currency, published_at.date(), rate, published_at)
                    ] * num_copies

    def link(self):
        typical_urls = ["/p/1", "/p/1", "/p/2", "item/3#x", "https://a.example/p/1"]
        dot_segment_urls = ["..", "../../../up", "./a/./b/../c/.", "//cdn.example/../x"]
        return self.mostly(
            typical_urls,
            [
                "",
                "#top",
                "?",
                "?page=2&amp;x",
                "é/%zz",
                "mailto:a@x.test",
                *dot_segment_urls,
            ],
            0.4,
        )

    def attribute(self, name, value):
        quoted_forms = [
            f'{name}="{value}"',
            f"{name}='{value}'",
            f'\n{name} = "{value}"',
        ]
        return self.mostly(
            quoted_forms + [f"{name}={value} "] * value.isalnum(), [name], 0.03
        )

    def card(self):
        attributes = {
            name: self.mostly(*choices) for name, choices in CARD_ATTRIBUTES.items()
        } | {"data-url": self.link()}
        pairs = self.mostly([[]], [[("data-price", "1")]]) + [
            pair for pair in attributes.items() if self.random() < 0.97
        ]
        format_attribute = self.choice([self.attribute, '{}="{}"'.format])
        tag = self.mostly(["div"], ["DIV", "divx"])
        suffix = self.choice(["></div>", "/>", " >"])
        card = f"<{tag} {' '.join(format_attribute(*pair) for pair in pairs)}{suffix}"
        non_rendered_wrappers = [
            "<!-- {} -->",
            "<script>x = `{}`</script>",
            "<STYLE media=a>{}</STYLE>",
        ]
        return self.mostly(
            ["{}"], [*non_rendered_wrappers, "1 < 2 {}", "<?php ?>{}"]
        ).format(card)

    def offer(self):
        title = f'<a class="big title" href="{self.link()}"><b>Desk</b>\n&amp; <!-- no -->chair &copy 1</a>'
        link = self.mostly(
            [title], ["<a class=title>Bare</a>", '<a class="titles">x</a>' + title]
        )
        nested_cost = '<span class="cost">1,2<span>99</span>.5</span>0'
        cost = self.choice(
            [nested_cost, '<span class="old-cost">1</span><SPAN class=cost>7', ""]
        )
        classes = self.mostly(["offer", "x offer"], ["offers"])
        suffix = self.choice(["</li>", "", "<li>"])
        return f'<li class="{classes}">{link}{cost}{suffix}'

    def page(self, next_url):
        edge_case_markup = "<p title=\"<div class='product'>\"><a name=top><a href><a rel=nextish href=' /spaced\n'>"
        next_link = self.choice(NEXT_LINKS).format(next_url) if next_url else ""
        body = "".join(
            self.choice([self.card, self.card, self.offer])()
            for _ in range(self.randrange(8))
        )
        truncated_endings = [
            '<div class="product" data-name="a>',
            "<!-- <a href=x>",
            "<script><a href=x>",
        ]
        return f"<!DOCTYPE html>{edge_case_markup}{next_link}{body}{self.mostly(['</html>'], truncated_endings)}"

    def listing_pages(self):
        next_links = {f"https://a.example/shop/{i}/": f"../{i + 1}/" for i in range(21)}
        next_links |= {
            f"http://b.example:8080/l?page={i}": f"?page={max(1, (i + 1) % 5)}"
            for i in range(5)
        }
        next_links |= {
            f"https://open.example/{i}": "https://a.example/shop/17/" for i in range(4)
        }
        next_links |= {
            "https://a.example": "/cart",
            "https://a.example/cart": None,
            "file:///saved/a.html": "a.html",
        }
        next_links |= {
            "HTTPS://A.EXAMPLE/x": None,
            "https://shut.example/": None,
            "https://new.example/": None,
        }
        fetches = [
            (url, 200, self.page(link))
            for url, link in next_links.items()
            for _ in range(self.randint(1, 3))
        ]
        fetches += [
            ("https://a.example/shop/0/", 200, self.page("../1/")) for _ in range(40)
        ]
        fetches += [
            (
                self.choice(list(next_links)),
                self.choice([None, 404, 503]),
                self.page(None),
            )
            for _ in range(30)
        ]
        fetches += [
            ("https://open.example/none", 200, None),
            ("https://open.example/empty", 200, ""),
        ]
        fetches += [("https://down.example/", None, None)] * 70
        return [
            (i, url, self.instant(), status, html)
            for i, (url, status, html) in enumerate(fetches)
        ]

    def robots_files(self):
        lines = [
            "User-agent: *",
            "USER-AGENT : Catalog # us",
            "user-agent: other",
            "User-agent:",
            "",
            " ",
            "# note",
        ]
        lines += [
            "Disallow: /p/",
            "Allow: /p/1",
            "Disallow:",
            "Disallow: /caf%C3%A9",
            "Crawl-delay: 2",
            "Disallow: /*",
        ]
        lines += [
            "Sitemap: https://x.example/",
            "Disallow",
            "disallow:/a+b%",
            "Disallow: ?",
            "Disallow: /",
        ]
        for i in range(30):
            yield f"https://r{i}.example", 200, self.choice(["\n", "\r\n", "\r"]).join(
                self.choices(lines, k=14)
            )
        yield "https://a.example", 200, "User-agent: *\nAllow: /cart/open\nDisallow: /cart"
        statuses = {
            "http://b.example:8080": 404,
            "https://open.example": 200,
            "https://shut.example": 403,
        }
        yield from ((site, status, None) for site, status in statuses.items())
        yield from (
            (f"https://s{status}.example", status, "User-agent: *\nAllow: /")
            for status in (401, 301, 503)
        )
        yield "https://down.example", None, None

    def crawl_frontier(self):
        sites = [f"https://r{i}.example" for i in range(30)] + [
            "https://a.example"
        ] * 15
        sites += [
            "HTTPS://R1.EXAMPLE",
            "https://s401.example",
            "https://s301.example",
            "https://s503.example",
        ]
        paths = [
            "",
            "/",
            "/p/1",
            "/P/1",
            "/%70/2",
            "/café",
            "/caf%c3%a9/x",
            "/a+b%",
            "?q",
            "/*",
            "/%ff",
            "/cart/open",
        ]
        edge_case_urls = [
            None,
            "",
            "/saved/a.html",
            "D:\\a.html",
            "mailto:a@x.test",
            "FILE:///a",
            "https://new.example/",
        ]
        for i in range(400):
            url = self.mostly(
                [self.choice(sites) + self.choice([*paths, f"/n/{i}", f"/m/{i}"])],
                edge_case_urls,
                0.1,
            )
            yield url, self.mostly([self.instant()], [None]), self.random() < 0.1
        seed_urls = [
            f"https://a.example{path}" for path in ("/shop/0/", "/shop/5/", "", "/cart")
        ]
        seed_urls += [f"https://open.example/{path}" for path in ("none", 1, 2)]
        seed_urls += [
            f"http://b.example:8080/l?page={page_number}" for page_number in (0, 3)
        ]
        seed_urls += ["HTTPS://A.EXAMPLE/x", "file:///saved/a.html"]
        yield from (
            (url, None, is_seed) for url in seed_urls for is_seed in (True, True, False)
        )

    def site_answers(self):
        def make_page(next_url, product_name="é", encoding="utf-8"):
            card = f'<div class="product" data-name="{product_name}" data-price="5" data-url="p/1"></div>'
            return (card * 2 + f'<a rel="next" href="{next_url}">').encode(encoding)

        def make_redirect(url, location, status=301, attempt=1):
            return url, attempt, status, None, location, None

        site_a = "https://a.example"
        site_b = "http://b.example:8080"
        open_site = "https://open.example"
        yield make_redirect(f"{site_a}/robots.txt", "HTTPS://CDN.EXAMPLE/rules#top")
        yield "https://cdn.example/rules", 1, 200, "text/plain; charset=x", None, b"User-agent: *\r\nDisallow: /cart"
        yield f"{site_b}/robots.txt", 1, 404, None, None, b"User-agent: *\nDisallow: /"
        yield from [(f"{open_site}/robots.txt", 1, 200, None, "/ignored", None)] * 2
        yield "https://r1.example/robots.txt", 1, 200, None, None, b"# caf\xe9"
        yield "https://r2.example/robots.txt", 2, 200, None, None, b""
        yield "https://late.example/robots.txt", 1, 200, None, None, "\ufeff# open".encode()
        shift_jis_page = make_page("../1/#x", "収納", "shift_jis")
        yield from [
            (
                f"{site_a}/shop/0/",
                1,
                200,
                'TEXT/HTML; x=1;Charset= "Shift_JIS"',
                None,
                shift_jis_page,
            )
        ] * 2
        yield f"{site_a}/shop/1/", 1, 200, "text/html; charset=shop-default", None, make_page(
            "../9/"
        )
        yield make_redirect(
            f"{site_a}/shop/1/", "https://late.example/list", 307, attempt=3
        )
        yield "https://late.example/list", 2, 200, "text/html;charset=windows-1252", None, make_page(
            "../0/"
        ) + b"\x81"
        yield f"{site_a}/shop/5/", 1, 200, "text/html; charset=", None, make_page(
            "/cart"
        ) + b"\xf0\x9f\xff"
        yield f"{site_a}/x", 1, 200, "text/html; charset=ISO-8859-1", None, make_page(
            "shop/5/", "\x80", "latin-1"
        )
        yield from (
            make_redirect(site_a, "/cart/1", 302),
            make_redirect(f"{site_a}/", "p/1", 308),
            make_redirect(f"{site_a}/p/1", "//open.example/none"),
        )
        yield from (
            make_redirect(f"{site_b}/l?page=0", "?page=0"),
            (f"{site_b}/l?page=0", 2, 503, None, None, None),
        )
        yield from (
            make_redirect(f"{site_b}/l?page=3", ""),
            (f"{site_b}/l?page=3", 4, 200, None, None, make_page("")),
        )
        yield from (
            (f"{open_site}/none", 1, 200, "text/html; charset=x", None, None),
            make_redirect(f"{open_site}/1", "mailto:a@x.test"),
        )

    def pages(self):
        base_urls = [
            "https://a.example",
            "https://a.example/b/c/d;p?q#f",
            "http://a.example?q/x",
            None,
        ]
        for page_id in range(30):
            links = "".join(f'<A HREF=" {self.link()}">' for _ in range(5))
            yield page_id, self.choice(base_urls), self.mostly(
                [links + self.page(None)], [None, ""]
            )

    def invoice_text(self):
        return self.choice(["\n", "\r\n", "\r"]).join(
            self.mostly(*choices) for choices in INVOICE_LINES
        )

    def invoice_docs(self):
        edge_case_names = [
            "_a.txt",
            ".b.txt",
            "c d+%41[é] 10:30.txt",
            "e.TXT",
            "f.txt.bak",
        ]
        for doc_id, name in enumerate(
            edge_case_names + [f"doc{i}.txt" for i in range(115)]
        ):
            yield doc_id, name, self.instant(), self.mostly(
                [self.invoice_text()], [None, ""], 0.08
            )

    def item(self, edge_case_numbers):
        return {
            "description": self.mostly(["Lamp", "nut & bolt"], ["", None], 0.05),
            "quantity": self.mostly([2.0], edge_case_numbers, 0.1),
            "unit_price": self.mostly([10.0], edge_case_numbers, 0.1),
        }

    def invoice(self, edge_case_numbers):
        line_items = [
            self.item(edge_case_numbers) for _ in range(self.mostly([1], [0, 2, 30]))
        ]
        edge_case_totals = [17.99, 22.23, 1.2e7 + 0.5, *edge_case_numbers]
        return {
            "invoice_number": self.mostly(
                ["A-17", "a 17", f"B{self.randrange(300)}"],
                [None, "", "7", "A-17\n", "--"],
            ),
            "invoice_date": self.mostly(
                ["2025-02-03", "2025-13-45"], [None, "", "3/4/25", "it's %s"]
            ),
            "vendor": self.mostly(
                ["Oak & Elm", " OAK  ELM", "Élan™", "収納箱"],
                [None, "", " ab\xa0", "😀😀"],
            ),
            "currency": self.mostly(
                ["USD", "EUR", "CHF", "XAU"], [None, "", "$", "usd"]
            ),
            "total": self.mostly(
                [20.0, 21.5, 18.0, 22.22, 20.004, 20.005], edge_case_totals, 0.3
            ),
            "line_items": self.mostly([line_items], [None, [None]], 0.08),
        }

    def answer(self):
        invoice = self.invoice(
            [None, 0, -1, 0.1 + 0.2, True, "5", [], {}, 10**20, 1e-7]
        )
        if self.random() < 0.15:
            key = self.choice([*invoice, "Total", "po.number", ""])
            invoice[key] = self.choice(
                [1, 1.0, 1e22, 10**25, False, [1], {"a": 1}, None]
            )
        invoice["payment"] = self.mostly(*PAYMENTS, 0.4)
        text = json.dumps(
            invoice, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        parseable = [text, f"Sure:\n```json\n{text}\n```", '{"total": "?", ' + text[1:]]
        invalid = [
            None,
            "",
            "} no {",
            "{}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": "\t"}',
            text.replace('"', "'"),
            text[:-9],
        ]
        invalid += [
            text + text,
            f"{text}, {text}",
            f"{text}] {{}}",
            text[:-1] + ",}",
            text[:-1] + ', "total": null}',
        ]
        return self.mostly(parseable, invalid, 0.25)

    def model_responses(self):
        fields = list(self.invoice([0]))
        edge_case_scores = [None, NAN, -0.1, 1.5, 0.495, 0.494, 0.285]
        for response_id in self.sample(range(400), 400):
            doc_id = self.mostly(
                [7, self.randrange(125), self.randrange(125)], [None], 0.05
            )
            reported_confidence = self.choice(
                [
                    {
                        field: self.mostly([1.0, 0.9], edge_case_scores)
                        for field in fields
                    },
                    None,
                ]
            )
            row = (
                response_id,
                doc_id,
                self.choice(["small", "Small"]),
                self.instant(),
                self.answer(),
                reported_confidence,
            )
            yield from [row] * self.mostly([1], [2, 5])

    def invoice_records(self):
        edge_case_numbers = [
            None,
            NAN,
            INFINITY,
            0.0,
            -0.0,
            -1.0,
            1e15,
            1e15 - 1,
            1 / 3,
            0.1 + 0.2,
            1e-7,
            0.0025,
            -0.0025,
            1e-300,
        ]
        for record_id in range(500):
            yield record_id, self.instant(), *self.invoice(
                edge_case_numbers
            ).values(), self.choice([True, False, None])
        one_cent_items = [{"description": "Lamp", "quantity": 1.0, "unit_price": 0.01}]
        yield 500, NEW_YEAR, "C-1", "2025-02-03", "Oak & Elm", "USD", 1e-300, one_cent_items, None
