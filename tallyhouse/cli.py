"""Command line for the jobs of one warehouse. The exit status is 1 if a job was refused or found a violation."""

import argparse
import json
import sys
from dataclasses import asdict, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.forecasting.registry import PublishValidationError
from tallyhouse.forecasting.settings import Settings
from tallyhouse.functions.measures import RATIOS, TOTALS
from tallyhouse.operators.changes import LOOKBACK_DAYS
from tallyhouse.session import build_session
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.layout import SchemaMismatch
from tallyhouse.sources.store import open_store
from tallyhouse.streaming.jobs import STREAM_JOBS
from tallyhouse.warehouse import audit, forecasts, pages, profile, views
from tallyhouse.warehouse.catalog import register_views
from tallyhouse.warehouse.export import REPORT_MODEL, export_report_model
from tallyhouse.warehouse.load import load_warehouse
from tallyhouse.warehouse.operations import run_due_jobs

MAX_DISPLAY_ROWS = 100


def main(argv: list[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if getattr(args, "code_version", None):
        args.settings = replace(args.settings, code_version=args.code_version)
    try:
        return 0 if args.run(build_session(), args) is not False else 1
    except (
        audit.LoadFailed,
        audit.LoadInProgress,
        SchemaMismatch,
        PublishValidationError,
    ) as error:
        print(error, file=sys.stderr)
        return 1


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the changes since the last successful load, or everything."""
    options = {
        "full": args.full,
        "compact": args.compact,
        "lookback_days": args.lookback_days,
    }
    options["abandon_after"] = timedelta(0) if args.take_over else audit.LEASE_TIMEOUT
    _print_json(
        asdict(load_warehouse(spark, args.source, args.warehouse, args.at, **options))
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Choose, store and publish the champion forecast of total sales."""
    return _run_forecast_job(forecasts.train_total_sales, spark, args)


def _score(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish a forecast of total sales from the stored champion."""
    return _run_forecast_job(forecasts.score_total_sales, spark, args)


def _run_due(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run whatever is due at the latest five-minute mark."""
    scheduled_time = args.at.replace(
        minute=args.at.minute // 5 * 5, second=0, microsecond=0
    )
    return run_due_jobs(
        spark, args.source, args.warehouse, scheduled_time, args.settings
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile and reconcile the warehouse and the source as it was last loaded."""
    warehouse = open_store(spark, args.warehouse)
    source = Source(spark, args.source, audit.watermark(warehouse))
    _write_or_show(
        profile.profile_warehouse(source, warehouse).orderBy("section", "item")
    )
    _write_or_show(profile.reconcile_warehouse(source, warehouse))


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Test the key, range and foreign-key constraints of the stored tables."""
    violations = (
        profile.audit_constraints(open_store(spark, args.warehouse))
        .filter("violations > 0")
        .collect()
    )
    _print_json([row.asDict() for row in violations])
    return not violations


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the tables of the report model and print where they are."""
    registry = open_store(spark, forecasts.registry_folder(args.warehouse))
    export = export_report_model(open_store(spark, args.warehouse), registry, args.to)
    _print_json({table.name: export.folders(table) for table in REPORT_MODEL})


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate measures by calendar and dimension columns."""
    _write_or_show(
        views.report(
            open_store(spark, args.warehouse), args.measures, args.by, args.slicers
        ),
        args.out,
    )


def _pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate every visual of the report pages under a selection."""
    warehouse = open_store(spark, args.warehouse)
    _write_or_show(
        pages.report_pages(warehouse, args.years, args.categories, args.territories),
        args.out,
    )


def _growth(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the selected months with those a year and a month earlier."""
    _write_or_show(
        pages.growth_cards(
            open_store(spark, args.warehouse), args.years, args.months, args.categories
        ),
        args.out,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over the tables and marts."""
    register_views(open_store(spark, args.warehouse))
    _write_or_show(spark.sql(args.query), args.out)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow the extracts with a streaming job."""
    job = STREAM_JOBS[args.job](Source(spark, args.source))
    job.start(
        spark, args.source, args.to, args.every, args.max_files
    ).awaitTermination()


def _run_forecast_job(job, spark: SparkSession, args: argparse.Namespace) -> bool:
    history = forecasts.SalesHistory.of_warehouse(open_store(spark, args.warehouse))
    run = job(history, forecasts.registry_folder(args.warehouse), args.settings)
    _print_json(run.report)
    return run.published


def _print_json(payload) -> None:
    print(json.dumps(payload, indent=2, default=str))


def _write_or_show(df: DataFrame, output_dir: str | None = None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--source": {"required": True, "help": "folder of the extracts"},
        "--warehouse": {"required": True, "help": "folder of the warehouse"},
        "--to": {"required": True, "help": "folder to publish into"},
        "--at": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "time on the source's clock",
        },
        "--full": {
            "action": "store_true",
            "help": "stage every order, whatever its stamps",
        },
        "--compact": {
            "action": "store_true",
            "help": "fold the changes of earlier loads into the tables",
        },
        "--lookback-days": {"type": int, "default": LOOKBACK_DAYS},
        "--take-over": {
            "action": "store_true",
            "help": "treat a batch that is still marked as running as dead",
        },
        "--settings": {
            "type": lambda text: Settings(**json.loads(text)),
            "default": Settings(),
            "help": "as JSON",
        },
        "--measures": {"nargs": "+", "required": True, "choices": [*TOTALS, *RATIOS]},
        "--by": {"nargs": "+", "default": []},
        "--slicers": {"type": json.loads, "help": 'as JSON, such as {"year": [2024]}'},
        "--years": {"nargs": "+", "type": int},
        "--months": {"nargs": "+", "type": int, "help": "numbers from 1 to 12"},
        "--categories": {"nargs": "+"},
        "--territories": {"nargs": "+"},
        "--code-version": {
            "help": "name of the release that models belong to; by default a digest of the code"
        },
        "--max-files": {
            "type": int,
            "help": "most files of a table per micro-batch; by default 32 GiB of them",
        },
        "--out": {
            "help": "write all rows to this new Parquet folder instead of showing the first"
        },
        "--every": {
            "help": 'keep running at an interval such as "5 minutes" instead of stopping when caught up'
        },
        "query": {},
        "job": {"choices": STREAM_JOBS},
    }
    commands = {
        "load": (
            _load,
            "--source --warehouse --at --full --compact --lookback-days --take-over",
        ),
        "train": (_train, "--warehouse --settings --code-version"),
        "score": (_score, "--warehouse --settings --code-version"),
        "run-due": (_run_due, "--source --warehouse --at --settings --code-version"),
        "profile": (_profile, "--source --warehouse"),
        "check": (_check, "--warehouse"),
        "export": (_export, "--warehouse --to"),
        "report": (_report, "--warehouse --measures --by --slicers --out"),
        "pages": (_pages, "--warehouse --years --categories --territories --out"),
        "growth": (_growth, "--warehouse --years --months --categories --out"),
        "sql": (_sql, "query --warehouse --out"),
        "stream": (_stream, "job --source --to --every --max-files"),
    }
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **options[option])
    return parser
