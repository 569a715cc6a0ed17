"""The batch jobs from the command line: ``python -m txnlens <command> ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from txnlens.errors import FilterError, TxnLensError
from txnlens.functions.columns import column_types
from txnlens.jobs import cleaning, history, ingest, report
from txnlens.operators.filters import LineFilter, create_filter_table
from txnlens.operators.mapping import NO_ALIASES, FieldMapping, suggest_mapping
from txnlens.plans.recipe import Recipe
from txnlens.plans.sessions import Action, resolve_actions
from txnlens.plans.standard import retail_recipe
from txnlens.session import build_session
from txnlens.sources.exports import Export, load_export
from txnlens.sources.uploads import folder_as_uploads

logger = logging.getLogger(__name__)

_QUERY_MODULES = (
    "retail",
    "market",
    "shops",
    "uploads",
    "cleaning",
    "dates",
    "sales",
    "customers",
    "products",
    "estimates",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [import_module(f"txnlens.queries.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_job_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Export, Recipe, FieldMapping]:
    export = load_export(
        spark, args.source, args.schema, args.encoding, args.multiline
    ).staged()
    chosen = dict(entry.split("=", 1) for entry in args.map)
    mapping = suggest_mapping(export.rows.columns, args.aliases) | chosen
    if args.recipe is None:
        return export, retail_recipe(mapping, args.free_form_dates), mapping
    actions = [
        Action(step_no, **entry) for step_no, entry in enumerate(args.recipe, start=1)
    ]
    events = resolve_actions(actions, column_types(export.rows))
    for event in events:
        if event.obstacle:
            logger.warning(
                "step %d is skipped: %s", event.action.step_no, event.obstacle
            )
    return export, events[-1].state.recipe if events else Recipe(), mapping


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean an export, narrow it if asked, and publish its nine chart datasets."""
    wanted = LineFilter(args.from_month, args.to_month, args.country)
    if not wanted.is_valid:
        raise FilterError("--from-month is after --to-month")
    filters = (
        None
        if wanted == LineFilter()
        else create_filter_table(spark, {args.filter_id: wanted})
    )
    export, recipe, mapping = _load_job_inputs(spark, args)
    report.publish_export_report(export, args.output, recipe, mapping, filters)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean an export and write it as CSV."""
    export, recipe, _ = _load_job_inputs(spark, args)
    cleaning.clean_and_export(export, recipe, args.output)


def _segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean an export and publish its customer table."""
    cleaning.publish_customer_table(*_load_job_inputs(spark, args), args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert an export into a history of invoice lines."""
    export, _, mapping = _load_job_inputs(spark, args)
    history.LineHistory(spark, args.output).merge(export, mapping)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV files and workbooks with any headers into one standard table."""
    ingest.ingest_uploads(
        folder_as_uploads(spark, args.source), args.output, aliases=args.aliases
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, and show or write its result."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _json_file(path: str) -> object:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} can't be read as JSON: {error}"
        ) from error


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnlens")
    commands = parser.add_subparsers(required=True)

    def command(run: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        subparser.set_defaults(run=run, recipe=None, free_form_dates=False)
        return subparser

    for run in (_report, _clean, _segment, _merge, _ingest):
        job = command(run)
        job.add_argument("source", help="a file or folder")
        job.add_argument("output", help="the folder to write under")
        job.add_argument(
            "--aliases",
            type=_json_file,
            default=NO_ALIASES,
            help="JSON: other names of each field",
        )
        if run is _ingest:
            continue
        job.add_argument("--map", action="append", default=[], metavar="FIELD=COLUMN")
        job.add_argument("--schema", help="column types as DDL; inferred by default")
        job.add_argument("--encoding", help="of CSV files; detected by default")
        job.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            help="whether CSV cells hold line breaks; detected by default",
        )
        if run is not _merge:
            steps = job.add_mutually_exclusive_group()
            steps.add_argument(
                "--recipe", type=_json_file, help="JSON: the steps to clean with"
            )
            steps.add_argument(
                "--free-form-dates", action="store_true", help="such as 12/1/10"
            )
        if run is _report:
            job.add_argument("--from-month", type=_month, metavar="YYYY-MM")
            job.add_argument("--to-month", type=_month, metavar="YYYY-MM")
            job.add_argument("--country")
            job.add_argument(
                "--filter-id", type=int, default=1, help="which report to replace"
            )
    query = command(_query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("tables", help="the folder that holds the Parquet tables")
    query.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("txnlens").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except TxnLensError as error:
        logger.error("%s", error)
        return 1
    return 0
