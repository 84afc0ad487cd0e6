"""Build, query and stream the housing tables."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthmart.catalog import find_queries
from hearthmart.errors import MalformedRowsError, SchemaError
from hearthmart.jobs.build import BUILT_TABLES, Job, LoadChoices, full_job
from hearthmart.jobs.from_files import landing_folder_job
from hearthmart.jobs.release import gated_release
from hearthmart.plans.facts import read_sources
from hearthmart.runtime.workspace import passing_stages
from hearthmart.sinks.run import Run
from hearthmart.sinks.snapshots import Storage
from hearthmart.sinks.warehouse import CatalogWarehouse, FolderWarehouse, Warehouse
from hearthmart.sources.tables import read_tables
from hearthmart.streaming.appraisals import maintain_yearly_appraisals
from hearthmart.streaming.ingest import ingest_files
from hearthmart.streaming.output import StreamOutput, read_stream
from hearthmart.streaming.prices import maintain_price_alerts, maintain_price_matches
from hearthmart.streaming.sales import (
    maintain_distinct_sales,
    maintain_weekly_deliveries,
    maintain_yearly_sales,
)

_MAX_ROWS_SHOWN = 100

# Job name -> (job function, streaming sources, static sources).
_STREAMS = {
    "yearly_sales": (maintain_yearly_sales, ["zip_sales"], []),
    "distinct_sales": (maintain_distinct_sales, ["zip_sales"], []),
    "weekly_deliveries": (maintain_weekly_deliveries, ["zip_sales"], []),
    "price_matches": (maintain_price_matches, ["zip_sales", "listings"], []),
    "price_alerts": (maintain_price_alerts, ["listings"], []),
    "yearly_appraisals": (
        maintain_yearly_appraisals,
        ["appraisals"],
        ["tract_map", "tract_zip"],
    ),
    "file_ingest": (ingest_files, ["landed_files"], []),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (SchemaError, MalformedRowsError) as error:
        raise SystemExit(f"hearthmart: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output",
        required=True,
        help="folder or URI for tables, quarantine and checkpoints",
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    batch = argparse.ArgumentParser(add_help=False, parents=[common])
    batch.add_argument(
        "--label",
        help="the run's label, by default the time; give an earlier one to resume that run",
    )
    batch.add_argument(
        "--strict",
        action="store_true",
        help="stop at malformed rows instead of quarantining them",
    )
    load = argparse.ArgumentParser(add_help=False, parents=[batch])
    target_group = load.add_mutually_exclusive_group()
    target_group.add_argument(
        "--warehouse", help="folder of warehouse tables; by default OUTPUT/warehouse"
    )
    target_group.add_argument("--database", help="catalog database of warehouse tables")
    load.add_argument(
        "--format", help="table format in that database, if not the catalog's default"
    )
    load.add_argument(
        "--partition-by-load", action=argparse.BooleanOptionalAction, default=True
    )
    tables_help = "folder of source tables, each named <source>.parquet"

    parser = argparse.ArgumentParser(prog="hearthmart", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the queries").set_defaults(
        command=_handle_list
    )

    build = commands.add_parser(
        "build", parents=[load], help="build, publish and load the three tables"
    )
    build.set_defaults(command=_handle_build)
    source_group = build.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help=tables_help)
    source_group.add_argument(
        "--landing", help="folder of raw files, in one subfolder per source"
    )
    build.add_argument("--bucket", help="where to publish; by default OUTPUT/bucket")
    for step in ("publish", "load"):
        build.add_argument(
            f"--{step}", action=argparse.BooleanOptionalAction, default=True
        )
        build.add_argument(
            f"--{step}-tables",
            nargs="+",
            choices=BUILT_TABLES,
            help="instead of the usual two",
        )
    snapshot_group = build.add_mutually_exclusive_group()
    snapshot_group.add_argument(
        "--snapshots",
        nargs="+",
        metavar="LABEL",
        help="load these snapshots instead of all",
    )
    snapshot_group.add_argument(
        "--newest",
        action="store_const",
        const="newest",
        help="load the newest snapshot alone",
    )
    build.add_argument(
        "--ignore",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="ignored when looking for repeats",
    )
    build.add_argument(
        "--replace",
        action="store_true",
        help="replace the warehouse tables instead of appending",
    )
    build.add_argument(
        "--partition-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="of the warehouse tables",
    )
    build.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for the warehouse's writer",
    )

    release = commands.add_parser(
        "release", parents=[load], help="release the fact table unless it lost coverage"
    )
    release.set_defaults(command=_handle_release)
    release.add_argument("--tables", required=True, help=tables_help)
    release.add_argument(
        "--max-lost-share",
        type=float,
        default=0.01,
        help="of any source's released ZIP-years",
    )

    query = commands.add_parser(
        "query", parents=[batch], help="save one query's result as a snapshot"
    )
    query.set_defaults(command=_handle_query)
    query.add_argument("name", choices=find_queries(), metavar="NAME")
    query.add_argument("--tables", required=True, help=tables_help)

    stream = commands.add_parser(
        "stream", parents=[common], help="keep a table current as source files arrive"
    )
    stream.set_defaults(command=_handle_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--tables",
        required=True,
        help=f"{tables_help}; streamed ones are folders that gain files",
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, work off what has arrived and end",
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _handle_list(_: argparse.Namespace) -> None:
    for name, query in find_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _handle_build(arguments: argparse.Namespace) -> None:
    run = _create_run(arguments)
    write_options = Storage(tuple(arguments.partition_by), _settings(arguments.option))
    snapshots = arguments.snapshots or arguments.newest or "all"
    job = Job(
        run,
        arguments.bucket,
        _create_warehouse(run, arguments),
        publish=arguments.publish and (arguments.publish_tables or True),
        load=arguments.load and (arguments.load_tables or True),
        choices=LoadChoices(
            snapshots, arguments.ignore, arguments.replace, write_options
        ),
    )
    if arguments.landing:
        totals = landing_folder_job(arguments.landing, job)
    else:
        totals = full_job(run.spark, arguments.tables, job)
    totals.orderBy("table_name", "destination").show(_MAX_ROWS_SHOWN, truncate=False)


def _handle_release(arguments: argparse.Namespace) -> None:
    run = _create_run(arguments)
    source_reader = partial(read_sources, run.spark, arguments.tables)
    report = gated_release(
        source_reader, run, _create_warehouse(run, arguments), arguments.max_lost_share
    )
    report.show(truncate=False)
    if not report.first().released:
        raise SystemExit("hearthmart: the fact table was held back")


@passing_stages()
def _handle_query(arguments: argparse.Namespace) -> None:
    run = _create_run(arguments)
    query = find_queries()[arguments.name]
    context = {"run": run, "job": Job(run)}
    query_kwargs = {
        name: context[name]
        for name in inspect.signature(query).parameters
        if name in context
    }
    run.save(arguments.name, query(run.spark, arguments.tables, **query_kwargs))
    print(run.table(arguments.name).folder_of(run.label))


def _handle_stream(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session(arguments)
    start_job, streaming_sources, static_sources = _STREAMS[arguments.name]

    def read_source_stream(source: str) -> DataFrame:
        return read_stream(
            spark,
            f"{arguments.tables}/{source}.parquet",
            source,
            arguments.files_per_batch,
        )

    inputs = [
        *map(read_source_stream, streaming_sources),
        *read_tables(spark, arguments.tables, *static_sources),
    ]
    start_job(*inputs, StreamOutput(arguments.output, arguments.interval)).wait()


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    settings = {"spark.ui.enabled": "false"} | _settings(arguments.conf)
    return SparkSession.builder.appName("hearthmart").config(map=settings).getOrCreate()


def _create_run(arguments: argparse.Namespace) -> Run:
    run = Run(
        _get_spark_session(arguments),
        arguments.output,
        arguments.label,
        arguments.strict,
    )
    print(f"run label: {run.label}")
    return run


def _settings(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.partition("=")[::2] for pair in pairs)


def _create_warehouse(run: Run, arguments: argparse.Namespace) -> Warehouse:
    if arguments.database:
        return CatalogWarehouse(
            run.spark,
            arguments.database,
            arguments.format,
            None,
            arguments.partition_by_load,
        )
    return FolderWarehouse(
        run.spark, arguments.warehouse or f"{run.output_dir}/warehouse"
    )
