"""Running the jobs from a shell or a scheduler: ``python -m martsmith <job> --help``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from martsmith.operators.profile import row_counts
from martsmith.plans.articles import approximate, matrix, neighbours
from martsmith.plans.articles.source import read_articles
from martsmith.plans.cafe.export import CLEANING_REPORT, clean_pos_export
from martsmith.plans.catalog.crawl import CAPTURES
from martsmith.plans.catalog.scrape import scrape
from martsmith.plans.marketplace.audit import audit_warehouse, summarize_check_results
from martsmith.plans.marketplace.backfill import backfill_warehouse
from martsmith.plans.marketplace.load import load_warehouse
from martsmith.plans.marketplace.reports.suite import (
    extract_headline_metrics,
    publish_reports,
)
from martsmith.plans.marketplace.source import Source
from martsmith.plans.school import registry
from martsmith.plans.school.analytics import publish_class_report
from martsmith.plans.school.schema import CHANGES, ENTITIES
from martsmith.plans.shop import audit as shop_audit
from martsmith.plans.shop import schema as shop_schema
from martsmith.plans.shop.refresh import refresh_warehouse
from martsmith.plans.shop.source import ShopSource
from martsmith.session import build_session
from martsmith.sources.store import Store
from martsmith.sources.table import Landing
from martsmith.sources.watermarks import CONTROL


def _show_summary(summary: DataFrame) -> None:
    summary.show(100, truncate=False)


def load_marketplace(args: argparse.Namespace, store: Store) -> None:
    """Load, update or restart the marketplace warehouse."""
    load_warehouse(
        Source(Landing(store.spark, args.source)),
        store,
        update_orders=args.update_orders,
    )
    _show_summary(store.read(CONTROL))


def backfill_marketplace(args: argparse.Namespace, store: Store) -> None:
    """Load the marketplace's fact rows that the watermarks skipped."""
    _show_summary(backfill_warehouse(Source(Landing(store.spark, args.source)), store))


def report_marketplace(args: argparse.Namespace, store: Store) -> None:
    """Publish the standard reports from a stored marketplace warehouse."""
    _show_summary(
        extract_headline_metrics(
            publish_reports(Store(store.spark, args.source), store)
        )
        .groupBy("report_name")
        .count()
    )


def audit_marketplace(args: argparse.Namespace, store: Store) -> None:
    """Check the stored marketplace warehouse; exit with status 1 if a check fails."""
    summary = summarize_check_results(audit_warehouse(store, reports=store))
    _show_summary(summary)
    if not summary.filter("NOT passed").isEmpty():
        sys.exit(1)


def refresh_shop(args: argparse.Namespace, store: Store) -> None:
    """Rebuild the shop warehouse."""
    load_time = args.load_time or datetime.now(UTC).replace(tzinfo=None)
    refresh_warehouse(ShopSource(Landing(store.spark, args.source)), store, load_time)
    _show_summary(row_counts(store, shop_schema.DIMENSIONS + shop_schema.FACTS))


def audit_shop(args: argparse.Namespace, store: Store) -> None:
    """Check the references and keys of the stored shop warehouse."""
    _show_summary(shop_audit.audit_warehouse(store, reports=store))


def clean_cafe(args: argparse.Namespace, store: Store) -> None:
    """Clean a till's CSV export."""
    print(clean_pos_export(args.source, store))
    _show_summary(store.read(CLEANING_REPORT))


def similar_articles(args: argparse.Namespace, store: Store) -> None:
    """Store every article's most similar articles."""
    articles = read_articles(store.spark, args.source)
    search = (
        approximate.top_similar_approx if args.approximate else neighbours.top_similar
    )
    store.replace(
        neighbours.NEIGHBOURS,
        neighbours.with_titles(search(articles, args.count), articles),
    )
    _show_summary(row_counts(store, [neighbours.NEIGHBOURS]))


def similarity_matrix(args: argparse.Namespace, store: Store) -> None:
    """Store the similarity of all pairs of articles."""
    matrix.store_matrix(read_articles(store.spark, args.source), store)
    _show_summary(row_counts(store, [matrix.MATRIX_ARTICLES, matrix.MATRIX_STRIPS]))


def scrape_catalog(args: argparse.Namespace, store: Store) -> None:
    """Merge captured crawls into the book store."""
    captures = Landing(store.spark, args.source).read(CAPTURES)
    _show_summary(
        scrape(
            captures.filter(f"crawl_date >= DATE '{args.since}'"), store, args.max_pages
        )
    )


def class_report(args: argparse.Namespace, store: Store) -> None:
    """Load a class roster, store its ranking and summarise it."""
    _show_summary(publish_class_report(args.source, store))


def apply_changes(args: argparse.Namespace, store: Store) -> None:
    """Apply a change feed to the student, course and enrollment tables."""
    registry.apply_changes(store, Landing(store.spark, args.source).read(CHANGES))
    _show_summary(
        row_counts(
            store, [*(entity.table for entity in ENTITIES), registry.REJECTED_CHANGES]
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martsmith")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job, source: str | None) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        if source:
            command.add_argument("source", help=source)
        command.add_argument("store", help="folder of the stored tables")
        return command

    tables = "folder of source tables in Parquet"
    csv = "CSV file or folder"
    add(load_marketplace, tables).add_argument(
        "--update-orders", action="store_true", help="follow status changes"
    )
    add(backfill_marketplace, tables)
    add(report_marketplace, "folder of the stored warehouse")
    add(audit_marketplace, None)
    add(refresh_shop, tables).add_argument(
        "--load-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    add(audit_shop, None)
    add(clean_cafe, csv)
    similar = add(similar_articles, csv)
    similar.add_argument("--count", type=int, default=3, help="neighbours per article")
    similar.add_argument(
        "--approximate",
        action="store_true",
        help="find near-best ones in far less time",
    )
    add(similarity_matrix, csv)
    catalog = add(scrape_catalog, tables)
    catalog.add_argument(
        "--max-pages", type=int, default=0, help="pages per category; 0 for all"
    )
    catalog.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="first crawl date to merge",
    )
    add(class_report, csv)
    add(apply_changes, tables)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("martsmith").setLevel(logging.INFO)
    args.job(args, Store(build_session(), args.store))
