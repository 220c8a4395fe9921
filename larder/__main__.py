"""Run the batch jobs by name.

    python -m larder full-build --warehouse DIR --customers CSV --orders CSV --items CSV \\
        --products CSV --stores CSV --supplies CSV --ticket-lines PARQUET
    python -m larder gold-refresh --warehouse DIR
    python -m larder quarantine-feed --warehouse DIR --ticket-lines PARQUET
    python -m larder incremental-tickets --warehouse DIR --ticket-lines PARQUET --orders CSV

Submit with ``spark-submit -m``-style launchers or run directly; the session is
created with the settings in :mod:`larder.session`.
"""

from __future__ import annotations

import argparse
import logging

from larder.plans import incremental, pipeline, silver
from larder.session import build_session
from larder.sources.csv_export import read_csv_export
from larder.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="larder")
    sub = parser.add_subparsers(dest="job", required=True)
    build = sub.add_parser("full-build", help="build all thirteen tables from the sources")
    for name in ("customers", "orders", "items", "products", "stores", "supplies"):
        build.add_argument(f"--{name}", required=True, help=f"CSV export of {name}")
    feed = build.add_mutually_exclusive_group(required=True)
    feed.add_argument("--ticket-files", help="folder of JSON Lines feed files")
    feed.add_argument("--ticket-lines", help="landed feed lines (Parquet)")
    refresh = sub.add_parser("gold-refresh", help="rebuild both marts from stored silver")
    quarantine = sub.add_parser("quarantine-feed", help="store feed lines the strict load rejects")
    quarantine.add_argument("--ticket-lines", required=True)
    incr = sub.add_parser("incremental-tickets", help="merge newly landed feed files into the mart")
    incr.add_argument("--ticket-lines", required=True)
    incr.add_argument("--orders", required=True, help="CSV export of orders (seeds the mart)")
    for p in (build, refresh):
        p.add_argument("--buckets", type=int, help="files that tables keyed by order are split into")
    for p in (build, refresh, quarantine, incr):
        p.add_argument("--warehouse", required=True, help="root folder of the stored tables")
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(f"larder-{args.job}", master=args.master)
    if args.job == "full-build":
        sources = pipeline.SourceLocations(
            customers=args.customers, orders=args.orders, items=args.items, products=args.products,
            stores=args.stores, supplies=args.supplies,
            ticket_lines=args.ticket_files or args.ticket_lines, lines_as_table=not args.ticket_files)
        pipeline.full_build(spark, sources, args.warehouse, args.buckets).show(truncate=False)
    elif args.job == "gold-refresh":
        pipeline.gold_refresh(spark, args.warehouse, args.buckets).show(truncate=False)
    elif args.job == "quarantine-feed":
        pipeline.quarantine_feed(spark, spark.read.parquet(args.ticket_lines), args.warehouse)
    else:
        orders = silver.dim_orders(read_csv_export(spark, args.orders))
        report = incremental.refresh_from_new_files(
            Warehouse(spark, args.warehouse), spark.read.parquet(args.ticket_lines), orders)
        report.show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
