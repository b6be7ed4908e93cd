"""Registry of built-in queries and the CLI entry point for running them."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from offercast.queries import (
    files,
    monitoring,
    preparation,
    runs,
    scoring,
    short_searches,
    streams,
    tables,
    training,
)
from offercast.session import build_session
from offercast.sources.folders import parquet_writer
from offercast.sources.warehouse import Warehouse


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = _discover_queries(
    files, tables, preparation, scoring, monitoring, training, runs, streams
)
SHORT_SEARCHES = _discover_queries(short_searches)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    query = (QUERIES | SHORT_SEARCHES if args.short_search else QUERIES)[args.query]
    query_params = inspect.signature(query).parameters
    if args.table_folder and "warehouse" not in query_params:
        parser.error(f"{args.query} stores no tables")
    if args.model_folder and "model_folder" not in query_params:
        parser.error(f"{args.query} keeps no models")

    spark, query_kwargs = build_session(), {}
    if args.table_folder:
        query_kwargs["warehouse"] = Warehouse(
            spark, args.table_folder, args.namespace, args.prefix
        )
    if args.model_folder:
        query_kwargs["model_folder"] = args.model_folder
    result_df = query(spark, args.data_dir, **query_kwargs)
    if args.output:
        parquet_writer(result_df).save(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="offercast-query",
        description="Run one ready-made query.",
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", help="folder that holds each table as <name>.parquet"
    )
    parser.add_argument(
        "--output",
        help="new folder for all result rows, as Parquet; without it, a few are shown",
    )
    parser.add_argument(
        "--table-folder",
        help="folder for the query's tables, which a later run replaces",
    )
    parser.add_argument(
        "--namespace",
        default=Warehouse.namespace,
        help="catalog namespace of those tables",
    )
    parser.add_argument(
        "--prefix", default=Warehouse.prefix, help="start of their names"
    )
    parser.add_argument(
        "--model-folder", help="folder in which the champion is kept between runs"
    )
    parser.add_argument(
        "--short-search",
        action="store_true",
        help="try only a few settings of each tree ensemble",
    )
    return parser
