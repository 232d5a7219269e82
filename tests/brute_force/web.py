"""Brute-force reference implementations of the crawling and scraping queries, using the standard library HTML parser."""

import datetime as dt
import re
from functools import cached_property
from html.parser import HTMLParser
from itertools import groupby, pairwise, takewhile
from types import SimpleNamespace
from urllib.parse import unquote

from tests.brute_force.common import (
    WHITESPACE_CHARS,
    Tables,
    count,
    extend,
    group,
    to_micros,
    parse_number_with_commas,
    select_columns,
    round_half_up,
    normalize_whitespace,
    multiply_or_none,
)

PRODUCT_COLUMNS = "name price currency in_stock rating url"
URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def parse_html_events(html):
    """Parse HTML into ('start', name, attributes), ('end', name, None) and ('text', text, None) events."""
    events, parser = [], HTMLParser()
    parser.handle_starttag = lambda name, attrs: events.append(
        ("start", name, {k: v or "" for k, v in attrs})
    )
    parser.handle_startendtag = parser.handle_starttag
    parser.handle_endtag = lambda name: events.append(("end", name, None))
    parser.handle_data = lambda text: parser.cdata_elem or events.append(
        ("text", text, None)
    )
    parser.feed(html or "")
    return events


def find_tags(html, *tag_names):
    return [
        attrs
        for kind, name, attrs in parse_html_events(html)
        if kind == "start" and name in tag_names
    ]


def resolve_url(base_url, href):
    if base_url is None or href == "":
        return base_url
    scheme, host, path, query, fragment = URL_PARTS.fullmatch(href).groups("")
    base_scheme, base_host, base_path, base_query, _ = URL_PARTS.fullmatch(
        base_url
    ).groups("")
    if not scheme and not host:
        if not path:
            return (
                base_scheme + base_host + base_path + (query or base_query) + fragment
            )
        if not path.startswith("/"):
            path = (
                "/"
                if base_host and not base_path
                else base_path[: base_path.rfind("/") + 1]
            ) + path
        host = base_host
    while dot_segment := re.search(r"/\.\.?(?=/|$)", path):
        prefix = path[: dot_segment.start()]
        path = (
            prefix if dot_segment.group() == "/." else prefix.rpartition("/")[0]
        ) + (path[dot_segment.end() :] or "/")
    return (scheme or base_scheme) + host + path + query + fragment


def origin(url):
    scheme, host, *_ = URL_PARTS.fullmatch(url).groups("")
    return (scheme + host).lower() if scheme and host else ""


def is_http_url(url):
    return (url or "").lower().startswith(("http://", "https://"))


def decode(response):
    """Return the declared charset (UTF-8 by default) and the decoded body, which is None for an unknown charset."""
    parameters = [
        part.partition("=") for part in (response.content_type or "").split(";")[1:]
    ]
    charsets = [
        value.strip().strip('"').lower()
        for name, _, value in parameters
        if name.strip().lower() == "charset"
    ]
    charset = charsets and charsets[0] or "utf-8"
    try:
        return charset, (response.body or b"").decode(charset, "replace")
    except LookupError:
        return charset, None


def find_next_url(url, html):
    hrefs = [
        a.get("href")
        for a in find_tags(html, "a", "link")
        if "next" in a.get("rel", "").lower().split()
    ]
    return next((resolve_url(url, href).split("#")[0] for href in hrefs if href), None)


def parse_robots_groups(body):
    groups, current = [], None
    for line_no, line in enumerate(re.split("\r\n|\r|\n", body or ""), 1):
        field, colon, value = line.split("#")[0].partition(":")
        field = field.strip(WHITESPACE_CHARS).lower()
        value = unquote(value.strip(WHITESPACE_CHARS))
        if not line:
            current = None
        elif colon and field == "user-agent":
            if current is None or current.has_body:
                groups.append(
                    current := SimpleNamespace(
                        line=line_no, agents=set(), rules=[], has_body=False
                    )
                )
            current.agents.add(value.lower())
        elif (
            colon
            and current
            and field in ("allow", "disallow", "crawl-delay", "request-rate")
        ):
            current.has_body = True
            if field.endswith("allow"):
                current.rules.append((line_no, value, field == "allow" or not value))
    return groups


def is_start_tag(event, tag_name, css_class):
    return event[:2] == ("start", tag_name) and css_class in re.split(
        r"[ \t\n\f\r]", event[2].get("class", "")
    )


def find_element(events, tag_name, css_class):
    start = next(
        (
            i
            for i, event in enumerate(events)
            if is_start_tag(event, tag_name, css_class)
        ),
        None,
    )
    if start is None:
        return {}, ""
    depth, text = 0, ""
    for kind, value, _ in events[start:]:
        depth += {("start", tag_name): 1, ("end", tag_name): -1}.get((kind, value), 0)
        if depth == 0:
            break
        text += value if kind == "text" else ""
    return events[start][2], text


class WebReference(Tables):
    @cached_property
    def sites(self):
        return {
            file.origin: (file.status, parse_robots_groups(file.body))
            for file in self.robots_files
        }

    def verdict(self, url, rules=None):
        scheme, _, *rest = URL_PARTS.fullmatch(url).groups("")
        status, groups = rules or self.sites.get(origin(url), (None, []))
        if len(scheme) <= 2 or scheme.lower() == "file:":
            return True, "local", None
        if status not in (200, *range(400, 500)):
            return False, "unreadable", None
        if status != 200:
            return (
                (False, "forbidden", None)
                if status in (401, 403)
                else (True, "no_robots", None)
            )
        matching_groups = [
            g
            for g in groups
            if g.has_body
            and "*" not in g.agents
            and any(a in "catalogbot" for a in g.agents)
        ]
        matching_groups += [g for g in groups if g.has_body and "*" in g.agents]
        for line_no, path, is_allowed in (
            matching_groups[0].rules if matching_groups else []
        ):
            if (unquote("".join(rest)) or "/").startswith(path):
                return is_allowed, "rule", line_no
        return True, "no_rule", None

    def allowed(self, url):
        return self.verdict(url)[0]

    @cached_property
    def fetches(self):
        sorted_fetches = sorted(
            self.listing_pages, key=lambda fetch: (fetch.fetched_at, fetch.fetch_id)
        )
        return [
            extend(
                fetch, cards=list(self.cards_of(fetch)) if fetch.status == 200 else []
            )
            for fetch in sorted_fetches
        ]

    @staticmethod
    def cards_of(fetch):
        cards = [
            attrs
            for attrs in find_tags(fetch.html, "div")
            if attrs.get("class") == "product"
        ]
        for item_no, attrs in enumerate(cards, 1):
            raw = [
                attrs.get(f"data-{field}", "")
                for field in ("name", "price", "currency", "stock", "rating", "url")
            ]
            name, price, currency, stock, rating = (
                value.strip(WHITESPACE_CHARS) for value in raw[:5]
            )
            card = extend(fetch, item_no=item_no, raw=raw, page_url=fetch.url)
            card.name, card.url = name, resolve_url(fetch.url, raw[5])
            card.price, card.rating = parse_number_with_commas(
                price
            ), parse_number_with_commas(rating)
            card.currency, card.in_stock = currency.upper(), stock.lower() in {
                "1",
                "true",
                "yes",
                "in stock",
            }
            yield card

    @cached_property
    def successes(self):
        return [fetch for fetch in self.fetches if fetch.status == 200]

    @cached_property
    def latest(self):
        return {fetch.url: fetch for fetch in self.successes}

    def sightings(self, fetches):
        deduplicated = [
            {card.url: card for card in reversed(fetch.cards) if card.raw[5]}
            for fetch in fetches
        ]
        return group(
            [card for cards_by_url in deduplicated for card in cards_by_url.values()],
            lambda card: card.url,
        )

    @cached_property
    def scraped(self):
        return [
            card
            for url, fetch in self.latest.items()
            if self.allowed(url)
            for card in fetch.cards
        ]

    def listing_cards(self):
        return [
            (card.fetch_id, card.item_no, *card.raw)
            for fetch in self.fetches
            for card in fetch.cards
        ]

    def listing_products(self):
        return select_columns(
            [card for fetch in self.fetches for card in fetch.cards],
            f"fetch_id item_no {PRODUCT_COLUMNS}",
        )

    def listing_custom_markup(self):
        for fetch in self.successes:
            events = parse_html_events(fetch.html)
            for item_no, index in enumerate(
                [
                    index
                    for index, event in enumerate(events)
                    if is_start_tag(event, "li", "offer")
                ],
                1,
            ):
                offer_events = list(
                    takewhile(
                        lambda event: event[0] == "text" or event[1] != "li",
                        events[index + 1 :],
                    )
                )
                (attrs, name), (_, cost) = find_element(
                    offer_events, "a", "title"
                ), find_element(offer_events, "span", "cost")
                url = resolve_url(fetch.url, attrs.get("href", ""))
                yield fetch.fetch_id, item_no, normalize_whitespace(
                    name
                ), parse_number_with_commas(cost), url

    def scrape_listings(self):
        return select_columns(self.scraped, f"page_url item_no {PRODUCT_COLUMNS}")

    def upsert_product_catalog(self):
        for observations in self.sightings(
            [fetch for fetch in self.fetches if self.allowed(fetch.url)]
        ).values():
            latest_row = select_columns(
                observations, "url name price currency in_stock rating"
            )[-1]
            yield *latest_row, observations[0].fetched_at, observations[
                -1
            ].fetched_at, len(observations)

    def product_price_history(self):
        for url, observations in self.sightings(self.fetches).items():
            runs = [
                (offer, list(run))
                for offer, run in groupby(
                    observations, lambda c: (c.price, c.currency, c.in_stock)
                )
            ]
            start_times = [run[0].fetched_at for _, run in runs] + [None]
            for i, (offer, run) in enumerate(runs):
                yield url, i + 1, *offer, start_times[i], start_times[i + 1], len(run)

    def delisted_products(self):
        last_conclusive_fetch = {
            fetch.url: (fetch.fetched_at, fetch.fetch_id)
            for fetch in self.fetches
            if fetch.status in (404, 410)
            or (fetch.status == 200 and "</html>" in (fetch.html or ""))
        }
        for observations in self.sightings(self.fetches).values():
            if all(
                last_conclusive_fetch.get(card.page_url, ())
                > (card.fetched_at, card.fetch_id)
                for card in observations
            ):
                yield *select_columns(
                    observations, "url name price currency fetched_at"
                )[-1], len(observations)

    def stream_price_changes(self):
        for url, observations in self.sightings(self.fetches).items():
            for old, new in pairwise(
                card for card in observations if (card.price or 0) > 0
            ):
                if old.currency == new.currency and old.price != new.price:
                    ratio = float(new.price / old.price)
                    yield url, new.fetch_id, new.fetched_at, new.currency, old.price, new.price, ratio

    def scrape_health_by_site(self):
        for site, fetches in group(
            self.fetches, lambda fetch: origin(fetch.url)
        ).items():
            cards = [card for fetch in fetches for card in fetch.cards]
            ratings = [card.rating for card in cards if card.rating is not None]
            n_failed = count(f.status != 200 for f in fetches)
            n_empty = count(not f.cards for f in fetches)
            n_unpriced = count(c.price is None for c in cards)
            n_in_stock = count(c.in_stock for c in cards)
            avg_rating = float(sum(ratings) / len(ratings)) if ratings else None
            yield site, len(fetches), n_failed, n_empty - n_failed, len(
                cards
            ), n_unpriced, n_in_stock, avg_rating

    def cheapest_offers(self):
        rates = {row.currency: row.rate_to_usd for row in self.fx_rates}
        valid_cards = [
            c
            for c in self.scraped
            if c.in_stock and (c.price or 0) > 0 and c.name and c.currency in rates
        ]
        for product_key, cards in group(
            valid_cards, lambda card: normalize_whitespace(card.name).lower()
        ).items():
            offers = sorted(
                (
                    min(
                        round_half_up(
                            multiply_or_none(card.price, rates[card.currency])
                        )
                        for card in url_cards
                    ),
                    url,
                )
                for url, url_cards in group(cards, lambda card: card.url).items()
            )
            yield from (
                (product_key, rank, url, price, len(offers))
                for rank, (price, url) in enumerate(offers[:3], 1)
            )

    @staticmethod
    def links_of(page):
        hrefs = [
            attrs["href"] for attrs in find_tags(page.html, "a") if "href" in attrs
        ]
        return [
            (href, resolve_url(page.url, href.strip(" \t\n\f\r"))) for href in hrefs
        ]

    def page_links(self):
        return [
            (page.page_id, link_no, *link)
            for page in self.pages
            for link_no, link in enumerate(self.links_of(page), 1)
        ]

    def listing_next_links(self):
        return [
            (url, fetch.fetch_id, find_next_url(url, fetch.html))
            for url, fetch in self.latest.items()
        ]

    def pagination_crawl(self):
        next_urls = {
            url: next_url
            for url, _, next_url in self.listing_next_links()
            if self.allowed(url)
        }
        for start_url in {row.url for row in self.crawl_frontier if row.is_start}:
            visited, url = [], start_url
            while url in next_urls and url not in visited:
                visited.append(url)
                url = next_urls[url]
            stop_reason = (
                "end"
                if url is None
                else (
                    "loop"
                    if url in visited
                    else "not_fetched" if self.allowed(url) else "denied"
                )
            )
            for page_no, page_url in enumerate(visited, 1):
                yield start_url, page_no, page_url, len(self.latest[page_url].cards), (
                    stop_reason if page_no == len(visited) else None
                )

    def frontier_discovery(self):
        known_urls = {row.url for row in self.crawl_frontier + self.listing_pages}
        links = [
            (url.split("#")[0], fetch)
            for fetch in self.successes
            for url in [url for _, url in self.links_of(fetch)]
            + [card.url for card in fetch.cards]
        ]
        for url, inlinks in group(links, lambda link: link[0]).items():
            if url.startswith(("http://", "https://")) and url not in known_urls:
                yield url, len({f.url for _, f in inlinks}), min(
                    f.fetched_at for _, f in inlinks
                ), self.allowed(url)

    def robots_rules(self):
        for site, (status, groups) in self.sites.items():
            for rule_group in groups if status == 200 else []:
                yield from (
                    (site, line_no, agent, rule_group.line, *rule)
                    for line_no, *rule in rule_group.rules
                    for agent in rule_group.agents
                )

    def robots_gate(self):
        return [
            (url, *self.verdict(url))
            for url in {row.url for row in self.crawl_frontier if row.url}
        ]

    def crawl_schedule(self):
        rows_by_url = group(
            [row for row in self.crawl_frontier if row.discovered_at],
            lambda row: row.url,
        )
        max_timestamp = dt.datetime.max.replace(tzinfo=dt.UTC)
        remote_urls = [
            url
            for url, allowed, reason, _ in self.robots_gate()
            if allowed and reason != "local"
        ]
        remote_urls.sort(
            key=lambda url: (
                min(
                    (row.discovered_at for row in rows_by_url[url]),
                    default=max_timestamp,
                ),
                url,
            )
        )
        for site, urls in group(remote_urls, origin).items():
            yield from ((url, site, i + 1, float(i)) for i, url in enumerate(urls))

    def fetch_retry_plan(self):
        for url, fetches in group(self.fetches, lambda fetch: fetch.url).items():
            if n_failures := count(
                takewhile(lambda fetch: fetch.status != 200, reversed(fetches))
            ):
                last_fetch = fetches[-1]
                backoff = dt.timedelta(seconds=min(2**n_failures, 10))
                plan = (
                    ("retry", last_fetch.fetched_at + backoff)
                    if n_failures < 3
                    else ("give_up", None)
                )
                yield url, n_failures, last_fetch.status, last_fetch.fetched_at, *plan

    def crawl_compliance_audit(self):
        http_fetches = [
            fetch
            for fetch in self.fetches
            if fetch.url.lower().startswith(("http://", "https://"))
        ]
        for site, fetches in group(
            http_fetches, lambda fetch: origin(fetch.url)
        ).items():
            gaps = [
                to_micros(b.fetched_at - a.fetched_at) for a, b in pairwise(fetches)
            ]
            n_denied = count(not self.allowed(f.url) for f in fetches)
            n_delay_violations = count(gap < 10**6 for gap in gaps)
            yield site, len(fetches), n_denied, n_delay_violations, min(
                gaps, default=None
            ), not n_denied and not n_delay_violations

    @cached_property
    def recording(self):
        return group(
            sorted(self.site_answers, key=lambda response: -response.attempt),
            lambda response: response.url,
        )

    def request(self, url, attempt, is_allowed=lambda url: True):
        """Follow redirects and return the response chain and the URL blocked by robots.txt, if any."""
        responses = []
        while True:
            url = origin(url) + url.split("#")[0][len(origin(url)) :]
            if not is_allowed(url):
                return responses, url
            no_response = SimpleNamespace(url=url, status=None)
            response = next(
                (
                    recorded
                    for recorded in self.recording[url]
                    if recorded.attempt <= attempt
                ),
                no_response,
            )
            responses.append(
                extend(
                    response,
                    redirects=response.status in (301, 302, 303, 307, 308)
                    and response.location,
                )
            )
            if not responses[-1].redirects or len(responses) > 10:
                return responses, None
            url = resolve_url(url, response.location)

    def robots_file(self, site):
        response = self.request(f"{site}/robots.txt", 1)[0][-1]
        try:
            return response.status, (
                (response.body or b"").decode() if response.status == 200 else None
            )
        except UnicodeDecodeError:
            return None, None

    def decode_site_answers(self):
        for key, response in {
            (row.url, row.attempt): row
            for row in self.site_answers
            if row.status == 200
        }.items():
            charset, html = decode(response)
            yield *key, charset, html, None if html is None else html.count("\ufffd")

    def fetch_robots_files(self):
        sites = {origin(row.url) for row in self.crawl_frontier if is_http_url(row.url)}
        return [(site, *self.robots_file(site)) for site in sites]

    def redirect_targets(self):
        for url, *_ in self.crawl_schedule():
            responses, denied_url = self.request(url, 1, self.allowed)
            *redirects, last = responses
            outcome = (
                "denied" if denied_url else "too_many" if last.redirects else "arrived"
            )
            is_permanent = outcome == "arrived" and all(
                response.status in (301, 308) for response in redirects
            )
            if responses[0].redirects:
                yield url, outcome, len(redirects), (
                    last.url if redirects else None
                ), last.status, denied_url, is_permanent

    def visit(self, url):
        """Fetch a page with retries, checking each site's fetched robots.txt, and return (outcome, attempts, html)."""

        def is_allowed(target_url):
            status, body = self.robots_file(origin(target_url))
            return self.verdict(target_url, (status, parse_robots_groups(body)))[0]

        for attempt in (1, 2, 3):
            responses, denied_url = self.request(url, attempt, is_allowed)
            if denied_url:
                return "denied", attempt if responses else 0, None
            if (
                responses[-1].status == 200
                and (html := decode(responses[-1])[1]) is not None
            ):
                return "fetched", attempt, html
        return "failed", 3, None

    def crawl_sites_to_products(self):
        queue = list(
            {
                row.url
                for row in self.crawl_frontier
                if row.is_start and is_http_url(row.url)
            }
        )
        for url in queue:
            outcome, attempts, html = self.visit(url)
            if find_next_url(url, html) not in (None, *queue):
                queue.append(find_next_url(url, html))
            cards = select_columns(
                self.cards_of(SimpleNamespace(url=url, html=html)),
                f"item_no {PRODUCT_COLUMNS}",
            )
            yield from (
                (url, item_no, outcome, attempts, *rest)
                for item_no, *rest in cards or [(0, *[None] * 6)]
            )
