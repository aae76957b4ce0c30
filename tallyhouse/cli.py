"""Command-line interface for full batches, individual batch phases, named jobs and ad-hoc SQL."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import JOBS
from tallyhouse.operators.batch import Batch
from tallyhouse.plans.control import BatchControl
from tallyhouse.plans.integrity import integrity_report
from tallyhouse.plans.model import ALL_TABLES
from tallyhouse.plans.replay import replay
from tallyhouse.plans.run import BatchRunner, Rules
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import build_session, run_concurrently
from tallyhouse.sources.database import SourceDatabase
from tallyhouse.sources.landing import EmptyText
from tallyhouse.sources.schemas import SOURCE_TABLES, SourceTable
from tallyhouse.sources.source import SourceWindow, SourceDirectory
from tallyhouse.streaming.feed import FileStreamReader


class UsageError(Exception):
    """Raised for an invalid combination of command-line options."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))


def _run_batch(options: Namespace) -> None:
    """Run a full batch or resume an interrupted one. A new warehouse is backfilled first."""
    _build_runner(options).catch_up(_source(options), _resolve_batch(options))


def _replay_batches(options: Namespace) -> None:
    """Run daily batches until caught up with the source, resuming after the last closed batch."""
    _save_or_show(
        replay(
            _source(options),
            _resolve_batch(options),
            options.root,
            _build_rules(options),
        ),
        options,
    )


def _open_batch(options: Namespace) -> None:
    """Log the start of a batch."""
    _build_runner(options).open(_resolve_batch(options))


def _extract(options: Namespace) -> None:
    """Extract the rows changed since the batch date to the landing zone as CSV."""
    intake = _build_runner(options).intake
    batch = _resolve_batch(options)
    changes = _source(options).since(batch.day)
    _for_each_source_table(options, lambda table: intake.extract(changes, table, batch))


def _stage(options: Namespace) -> None:
    """Overwrite the staging tables with the landing files for the batch date."""
    intake = _build_runner(options).intake
    batch = _resolve_batch(options)
    _for_each_source_table(options, lambda table: intake.stage(table, batch))


def _load(options: Namespace) -> None:
    """Load the staged rows into the warehouse."""
    _build_runner(options).load(_resolve_batch(options), options.tables)


def _close_batch(options: Namespace) -> None:
    """Log the end of a batch that has been loaded into every table."""
    _build_runner(options).close(_resolve_batch(options))


def _check_integrity(options: Namespace) -> None:
    """Check the warehouse's keys, references and history periods; fail on any violation."""
    checks = integrity_report(Warehouse(_get_session(options), options.root)).collect()
    for table, check_name, row_count, violations in checks:
        print(f"{table}, {check_name}: {violations} violations in {row_count} rows")
    if any(check.violations for check in checks):
        raise SystemExit(1)


def _show_status(options: Namespace) -> None:
    """Show the last batch loaded into each stored table."""
    for table in BatchRunner(_get_session(options), options.root).tables():
        batch_suffix = "" if table.batch_no is None else f", batch {table.batch_no}"
        print(f"{table.path}: {table.version} writes{batch_suffix}")


def _list_unused_dirs(options: Namespace) -> None:
    """List the directories that no table uses any more, without deleting them."""
    for table in BatchRunner(_get_session(options), options.root).tables():
        for directory in table.unused_folders():
            print(directory)


def _run_sql(options: Namespace) -> None:
    """Query the warehouse tables with Spark SQL."""
    spark = _get_session(options)
    Warehouse(spark, options.root).register_views()
    _save_or_show(spark.sql(options.query), options)


def _run_job(options: Namespace) -> None:
    """Run a named job on a directory of source tables."""
    job, job_kwargs = JOBS[options.name], {}
    job_params = inspect.signature(job).parameters
    if "out_dir" in job_params:
        job_kwargs["out_dir"] = options.root
    if "feed" in job_params:
        job_kwargs["feed"] = FileStreamReader(
            slice_files=options.slice_files, every=options.every
        )
    elif options.slice_files or options.every:
        raise UsageError(f"{options.name} is not a streaming job")
    _save_or_show(job(_get_session(options), options.source, **job_kwargs), options)


def _list_jobs(_: Namespace) -> None:
    """List the named jobs."""
    for name, job in JOBS.items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _get_session(options: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _build_runner(options: Namespace) -> BatchRunner:
    return BatchRunner(_get_session(options), options.root, _build_rules(options))


def _build_rules(options: Namespace) -> Rules:
    return Rules(
        empty_text=EmptyText(options.empty_text),
        null_is_value=options.null_is_value,
        recount_days=options.recount_days,
        keep_rejects=options.keep_rejects,
    )


def _source(options: Namespace) -> SourceWindow:
    if options.source:
        return SourceDirectory(
            _get_session(options), options.source, end=options.before
        )
    if not options.jdbc_url:
        raise UsageError("give --source or --jdbc-url")
    return SourceDatabase(
        _get_session(options),
        options.jdbc_url,
        _read_properties(options.jdbc_properties) if options.jdbc_properties else {},
        table_pattern=options.table_pattern,
        control_table=options.control_table,
        connections=options.connections,
        end=options.before,
    )


def _read_properties(path: Path) -> dict[str, str]:
    lines = (line.strip() for line in path.read_text().splitlines())
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {key.strip(): value.strip() for key, _, value in pairs}


def _resolve_batch(options: Namespace) -> Batch:
    if (options.batch_no is None) != (options.batch_date is None):
        raise UsageError("--batch-no and --batch-date go together")
    if options.batch_date:
        return Batch(options.batch_no, options.batch_date)
    if options.control:
        return Batch.scheduled(_get_session(options).read.parquet(options.control))
    if (control := BatchControl(_get_session(options), options.root)).table.exists:
        return control.due()
    if not (options.source or options.jdbc_url):
        raise UsageError(
            "give --batch-no and --batch-date, or a source with a control table"
        )
    return Batch.scheduled(_source(options).batch_control())


def _for_each_source_table(
    options: Namespace, func: Callable[[SourceTable], None]
) -> None:
    run_concurrently(
        _get_session(options),
        func,
        (t for t in SOURCE_TABLES if t.name in options.tables),
    )


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallyhouse", description="Load and query a retail order warehouse."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    root_parser = ArgumentParser(add_help=False)
    save_parser = ArgumentParser(add_help=False)
    root_parser.add_argument(
        "--root", required=True, help="the folder that holds the stored tables"
    )
    save_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result here as Parquet"
    )
    batch_parser = _build_batch_parser()
    source_table_parser = _build_table_parser([table.name for table in SOURCE_TABLES])
    add_command("run", _run_batch, root_parser, batch_parser)
    add_command("replay", _replay_batches, root_parser, batch_parser, save_parser)
    add_command("open", _open_batch, root_parser, batch_parser)
    add_command("extract", _extract, root_parser, batch_parser, source_table_parser)
    add_command("stage", _stage, root_parser, batch_parser, source_table_parser)
    add_command(
        "load", _load, root_parser, batch_parser, _build_table_parser(ALL_TABLES)
    )
    add_command("close", _close_batch, root_parser, batch_parser)
    add_command("check", _check_integrity, root_parser)
    add_command("status", _show_status, root_parser)
    add_command("unused", _list_unused_dirs, root_parser)
    add_command("sql", _run_sql, root_parser, save_parser).add_argument("query")
    job_parser = add_command("job", _run_job, save_parser)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of those that `jobs` lists"
    )
    job_parser.add_argument(
        "--source", required=True, help="the folder of the source tables"
    )
    job_parser.add_argument(
        "--root", help="where to keep the job's tables; by default in a new folder"
    )
    job_parser.add_argument(
        "--slice-files", type=int, metavar="N", help="files per slice of a stream"
    )
    job_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '5 minutes'"
    )
    add_command("jobs", _list_jobs)
    return parser


def _build_table_parser(table_names: Sequence[str]) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=table_names,
        default=table_names,
        metavar="TABLE",
        help=f"any of {', '.join(table_names)}; by default all",
    )
    return parser


def _build_batch_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_argument_group("source")
    source_type_group = source_group.add_mutually_exclusive_group()
    source_type_group.add_argument(
        "--source", help="a folder with the source tables as Parquet"
    )
    source_type_group.add_argument("--jdbc-url", help="the live source database")
    add_arg = source_group.add_argument
    add_arg(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="key=value lines, such as the user",
    )
    add_arg(
        "--table-pattern",
        default="{}",
        help="how the database names a table, e.g. 'sales.{}'",
    )
    add_arg(
        "--control-table",
        default="batch_control",
        help="the database's table of batches",
    )
    add_arg("--connections", type=int, default=8, help="connections per table")
    add_arg(
        "--before",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="take no later stamps",
    )
    batch_help = "by default that of the root's control table, or else of the source's"
    add_arg = parser.add_argument_group("batch", batch_help).add_argument
    add_arg(
        "--control", metavar="PATH", help="a control table kept elsewhere, as Parquet"
    )
    add_arg("--batch-no", type=int)
    add_arg("--batch-date", type=date.fromisoformat, metavar="YYYY-MM-DD")
    add_arg = parser.add_argument_group("rules").add_argument
    add_arg(
        "--empty-text",
        choices=list(EmptyText),
        default="null",
        help="how empty text is staged",
    )
    add_arg(
        "--null-is-value",
        action="store_true",
        help="record changes from and to null in histories",
    )
    add_arg(
        "--recount-days",
        type=int,
        metavar="N",
        help="recount the last N days of the summaries",
    )
    add_arg(
        "--keep-rejects",
        action="store_true",
        help="keep the rows skipped for want of a parent",
    )
    return parser
