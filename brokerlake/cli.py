"""Load, query and maintain a brokerage warehouse."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from brokerlake.catalog import JOBS, supports_warehouse_input, writes_output
from brokerlake.plans.marts.views import (
    register_highest_paid,
    register_marts,
    register_tables,
)
from brokerlake.plans.upkeep.calls import append_call_files
from brokerlake.plans.warehouse.export import export_warehouse
from brokerlake.plans.warehouse.jobs import (
    publish_from_csv,
    resume_load,
    warehouse_publish,
)
from brokerlake.plans.warehouse.load import is_loaded
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.session import build_session
from brokerlake.sources.call_files import read_call_files
from brokerlake.sources.extracts import write_extract
from brokerlake.sources.feeds import LOAD_FEEDS
from brokerlake.sources.store import Store
from brokerlake.streaming import calls, intake, prices
from brokerlake.streaming.deliveries import read_feed_stream
from brokerlake.streaming.warehouse import start_warehouse_feed

# Streams that need a warehouse for lookups, mapped to their input feed and start function.
WAREHOUSE_STREAMS = {
    "investor-intake": ("investor_inserts", intake.start_investor_intake),
    "call-load": ("raw_calls", calls.start_call_load),
    "team-sales": ("raw_calls", calls.start_team_sales),
    "payroll": ("raw_calls", calls.start_payroll),
}
PRICE_STREAM = "latest-prices"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and preview any result, or write it in full if `--parquet` or `--csv` is given."""
    args = _build_parser().parse_args(argv)
    result_df = args.command(args)
    if result_df is None:
        return
    if args.parquet:
        result_df.write.parquet(args.parquet)
    elif args.csv:
        write_extract(result_df, args.csv)
    else:
        result_df.show(args.rows, truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        supported_inputs = (
            "feeds or warehouse" if supports_warehouse_input(name) else "feeds"
        )
        print(f"{name:28} {supported_inputs:20} {job.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> DataFrame:
    if args.store and not writes_output(args.job):
        raise SystemExit(
            f"{args.job} stores no tables; use --parquet or --csv to keep its result."
        )
    return JOBS[args.job](
        _create_session(args), args.source_dir, *([args.store] if args.store else [])
    )


def _load_feeds(args: argparse.Namespace) -> DataFrame:
    job = resume_load if args.resume else warehouse_publish
    return job(_create_session(args), args.feed_dir, args.warehouse_dir)


def _load_csv(args: argparse.Namespace) -> DataFrame:
    return publish_from_csv(
        _create_session(args),
        args.csv_dir,
        args.warehouse_dir,
        file_names=dict(args.file),
    )


def _append_calls(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    append_call_files(
        _open_loaded_store(spark, args.warehouse_dir),
        read_call_files(spark, args.files_dir),
    )


def _run_sql(args: argparse.Namespace) -> DataFrame:
    spark = _create_session(args)
    store = Store(spark, args.store_dir)
    register_tables(store)
    calls.register_totals(store)
    if is_loaded(store):
        warehouse = Warehouse.over_store(store)
        register_marts(spark, warehouse)
        if "highest_paid" in args.query.lower():
            register_highest_paid(spark, warehouse)
    return spark.sql(args.query)


def _run_stream(args: argparse.Namespace) -> None:
    if args.stream != PRICE_STREAM and not args.warehouse:
        raise SystemExit(f"{args.stream} needs --warehouse for its lookups.")
    spark = _create_session(args)
    store = Store(spark, args.output_dir)
    if args.stream == PRICE_STREAM:
        quotes_df = read_feed_stream(
            spark, args.inbox_dir, "raw_stock_spots", args.files_per_delivery
        )
        query = prices.start_latest_prices(quotes_df, store, args.every)
    else:
        feed, start_query = WAREHOUSE_STREAMS[args.stream]
        warehouse = Warehouse.over_store(_open_loaded_store(spark, args.warehouse))
        query = start_query(
            read_feed_stream(spark, args.inbox_dir, feed, args.files_per_delivery),
            warehouse,
            store,
            args.every,
        )
    query.awaitTermination()


def _run_warehouse_feed(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    input_dirs = {"raw_calls": args.calls_dir, "investor_inserts": args.requests_dir}
    input_streams = (
        read_feed_stream(spark, path, feed, args.files_per_delivery)
        for feed, path in input_dirs.items()
    )
    start_warehouse_feed(
        *input_streams, _open_loaded_store(spark, args.warehouse_dir), args.every
    ).awaitTermination()


def _export(args: argparse.Namespace) -> None:
    print(
        export_warehouse(
            _open_loaded_store(_create_session(args), args.warehouse_dir),
            args.export_dir,
        )
    )


def _compact(args: argparse.Namespace) -> None:
    store = Store(_create_session(args), args.store_dir)
    tables = {table.name: table for table in store.tables()}
    if args.table not in tables:
        raise SystemExit(f"{args.store_dir} has no table {args.table}.")
    store.compact(tables[args.table])


def _list_unused_folders(args: argparse.Namespace) -> None:
    for folder in Store(_create_session(args), args.store_dir).unused_folders():
        print(folder)


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _open_loaded_store(spark: SparkSession, warehouse_dir: str) -> Store:
    store = Store(spark, warehouse_dir)
    if not is_loaded(store):
        raise SystemExit(f"{warehouse_dir} holds no loaded warehouse.")
    return store


def _parse_key_value(setting: str) -> tuple[str, str]:
    key, _, value = setting.partition("=")
    if not value:
        raise argparse.ArgumentTypeError(f"{setting} has no value after an equals sign")
    return key, value


def _parse_feed_file(setting: str) -> tuple[str, str]:
    feed, file_name = _parse_key_value(setting)
    if feed not in LOAD_FEEDS:
        raise argparse.ArgumentTypeError(
            f"expected FEED=NAME, where FEED is one of {', '.join(LOAD_FEEDS)}"
        )
    return feed, file_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brokerlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_group = output_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--parquet",
        metavar="DIR",
        help="write the result to this new folder as Parquet",
    )
    output_group.add_argument(
        "--csv", metavar="DIR", help="write the result to this new folder as CSV"
    )
    output_group.add_argument(
        "--rows",
        type=int,
        default=40,
        help="rows to show otherwise (default: %(default)s)",
    )

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        *positionals: str,
        result: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            parents=[output_parser] if result else [],
        )
        subparser.set_defaults(command=handler)
        for argument in positionals:
            subparser.add_argument(argument)
        return subparser

    add_command(
        "jobs", _list_jobs, "list the batch jobs, what they read and what they are for"
    )
    run_parser = add_command("run", _run, "run a batch job", result=True)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "source_dir",
        help="a folder of Parquet feeds or, where the job allows, a stored warehouse",
    )
    run_parser.add_argument(
        "--store", metavar="DIR", help="where the job keeps its tables"
    )

    load_parser = add_command(
        "load",
        _load_feeds,
        "load the warehouse from Parquet feeds",
        "feed_dir",
        "warehouse_dir",
        result=True,
    )
    load_parser.add_argument(
        "--resume", action="store_true", help="finish an interrupted load"
    )
    csv_parser = add_command(
        "load-csv",
        _load_csv,
        "load the warehouse from CSV extracts",
        "csv_dir",
        "warehouse_dir",
        result=True,
    )
    csv_parser.add_argument(
        "--file",
        type=_parse_feed_file,
        action="append",
        default=[],
        metavar="FEED=NAME",
        help="a file's name",
    )
    add_command(
        "append-calls",
        _append_calls,
        "append delivered call files to the warehouse",
        "files_dir",
        "warehouse_dir",
    )
    add_command(
        "sql",
        _run_sql,
        "query stored tables, the marts and highest_paid()",
        "store_dir",
        "query",
        result=True,
    )

    stream_parser = add_command(
        "stream", _run_stream, "process Parquet files as they arrive"
    )
    stream_parser.add_argument("stream", choices=[*WAREHOUSE_STREAMS, PRICE_STREAM])
    stream_parser.add_argument("inbox_dir")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--warehouse", metavar="DIR", help="the loaded warehouse to look things up in"
    )
    input_dir_args = ("calls_dir", "requests_dir")
    feed_parser = add_command(
        "feed",
        _run_warehouse_feed,
        "stream calls and investors into the warehouse",
        *input_dir_args,
        "warehouse_dir",
    )
    for streaming_parser in (stream_parser, feed_parser):
        streaming_parser.add_argument(
            "--every",
            help="poll at this interval, such as '1 minute'; else stop when caught up",
        )
        streaming_parser.add_argument(
            "--files-per-delivery",
            type=int,
            help="the most files to take in one micro-batch",
        )
    add_command(
        "export",
        _export,
        "copy the star schema as plain Parquet, and print where",
        "warehouse_dir",
        "export_dir",
    )
    add_command(
        "compact",
        _compact,
        "merge the small files that appends have left in a table",
        "store_dir",
        "table",
    )
    add_command(
        "unused",
        _list_unused_folders,
        "list folders that the latest version of a store no longer uses",
        "store_dir",
    )
    return parser
