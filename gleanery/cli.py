"""Command-line interface: `gleanery clean`, `scrape`, `scrape-pages`, `crawl` and `extract`."""

import argparse
import json
import os
import re
import sys
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from gleanery.functions.urls import is_web_url
from gleanery.plans.invoices.job import PUBLISHED_NAMES, extract_folder
from gleanery.plans.invoices.scoring import REVIEW_THRESHOLD
from gleanery.plans.sales.config import CleaningConfig
from gleanery.plans.sales.job import clean_folder
from gleanery.plans.web import answers
from gleanery.plans.web.fetching import crawl
from gleanery.plans.web.job import saved_pages, scrape, scrape_paths
from gleanery.session import build_session
from gleanery.sources.store import TableStore
from gleanery.sources.tables import SCHEMAS, read_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then print its summary and output location."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"gleanery {args.job}")
    try:
        args.run(spark, args)
    except FileNotFoundError as exc:
        parser.exit(1, f"gleanery: {exc}\n")
    output_store = TableStore(spark, args.output)
    for name, value in output_store.read(args.summary).first().asDict().items():
        print(f"{name}: {value}")
    print(f"{output_store.root} holds {', '.join(output_store.tables)}")


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    config_values = (
        json.loads(args.config.read_text(encoding="utf-8")) if args.config else None
    )
    clean_folder(
        spark,
        args.input,
        args.output,
        CleaningConfig.from_mapping(spark, config_values),
    )


def _run_scrape(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.tables:
        fetches, robots_files = (
            read_table(spark, args.input, name)
            for name in ("listing_pages", "robots_files")
        )
    else:
        fetches = saved_pages(spark, args.input)
        robots_files = spark.createDataFrame([], SCHEMAS["robots_files"])
    scrape(fetches, robots_files, TableStore(spark, args.output))


def _run_scrape_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = [
        path if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:/", path) else os.path.abspath(path)
        for path in args.input
    ]
    records = scrape_paths(
        spark.createDataFrame(pa.table({"page_path": paths})),
        TableStore(spark, args.output),
    )
    for (path,) in records.where("outcome = 'missing'").select("page_path").collect():
        print(f"gleanery: there is no page {path}", file=sys.stderr)


def _run_crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    seed_urls = (
        spark.read.text(args.input).selectExpr("trim(value) as url").where("url != ''")
    )
    if skipped_count := seed_urls.where(~is_web_url(seed_urls.url)).count():
        print(
            f"gleanery: {skipped_count} of the URLs are not on the web; give saved pages to scrape-pages",
            file=sys.stderr,
        )
    web = answers.LiveWeb(
        TableStore(spark, args.recording), answers.Fetcher(user_agent=args.user_agent)
    )
    crawl(
        seed_urls,
        web,
        TableStore(spark, args.output),
        crawler=args.user_agent.partition("/")[0],
    )


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    extract_folder(spark, args.input, args.output, args.review_threshold)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gleanery")
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str,
        handler,
        summary_table: str,
        description: str,
        input_help: str,
        **input_options,
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.add_argument("input", help=input_help, **input_options)
        job_parser.add_argument("output", help="folder to publish the results in")
        job_parser.set_defaults(run=handler, summary=summary_table)
        return job_parser

    sales_summary = "sales_summary"
    products_summary = "products_summary.json"
    invoices_summary = PUBLISHED_NAMES["summary"]
    clean_parser = add_job(
        "clean",
        _run_clean,
        sales_summary,
        "merge sales exports into one clean table",
        "folder of .csv files",
    )
    clean_parser.add_argument(
        "--config", type=Path, help="JSON file with lookups and settings"
    )
    scrape_parser = add_job(
        "scrape",
        _run_scrape,
        products_summary,
        "turn stored listing pages into products",
        "folder of .html files",
    )
    scrape_parser.add_argument(
        "--tables",
        action="store_true",
        help="the input holds listing_pages and robots_files instead",
    )
    add_job(
        "scrape-pages",
        _run_scrape_pages,
        products_summary,
        "scrape single saved pages",
        "paths or file URLs",
        nargs="+",
    )
    crawl_parser = add_job(
        "crawl",
        _run_crawl,
        products_summary,
        "fetch whole listings politely and scrape them",
        "file of start URLs",
    )
    crawl_parser.add_argument(
        "--user-agent",
        default=answers.USER_AGENT,
        help="how the crawler identifies itself",
    )
    crawl_parser.add_argument(
        "--recording",
        help="folder that keeps the sites' answers; give it again to resume a crawl",
    )
    extract_parser = add_job(
        "extract",
        _run_extract,
        invoices_summary,
        "turn documents into checked invoices",
        "folder of .txt files",
    )
    extract_parser.add_argument(
        "--review-threshold",
        type=float,
        default=REVIEW_THRESHOLD,
        help="least confidence to approve",
    )
    return parser
