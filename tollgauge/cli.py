"""Command-line interface to list and run queries, and to show or drill into the results of a completed audit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from tollgauge import catalog
from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.operators.drilldown import DIMENSIONS, roll_up
from tollgauge.plans.audit import read_dashboard, read_report
from tollgauge.plans.drilldown import read_selection
from tollgauge.session import build_session, tune_shuffle_partitions
from tollgauge.sources import files
from tollgauge.sources.formats import export_csv
from tollgauge.sources.results import ResultStore
from tollgauge.streaming.feed import TriggerConfig

VIEWS = {"dashboard": read_dashboard, "report": read_report}


def _parse_parameter(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not of the form NAME=NUMBER"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    common_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )
    output_group = common_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder, and show nothing",
    )
    output_group.add_argument(
        "--csv",
        metavar="PATH",
        help="write the result to this new CSV folder, and show nothing",
    )
    config_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    config_parser.add_argument(
        "--config",
        type=Path,
        help="JSON file with audit parameters that differ from the defaults",
    )

    parser = argparse.ArgumentParser(
        prog="tollgauge", description="Audit a road toll from taxi trip records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    run_parser = subparsers.add_parser(
        "run", parents=[config_parser], help="run one query"
    )
    run_parser.add_argument(
        "query",
        choices=catalog.queries(),
        metavar="QUERY",
        help="a name that `list` shows",
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of input tables or of monthly files"
    )
    run_parser.add_argument(
        "--output", help="folder for the tables that the query stores"
    )
    run_parser.add_argument(
        "--poll-every",
        metavar="INTERVAL",
        help="keep a stream running, for example '5 minutes'",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=NUMBER",
        help="a further argument of the query's function, for example fraction=0.01; may be repeated",
    )

    show_parser = subparsers.add_parser(
        "show",
        parents=[config_parser],
        help="derive figures from the results of an earlier run",
    )
    show_parser.add_argument("view", choices=VIEWS)
    show_parser.add_argument(
        "--output", required=True, help="the output folder of that run"
    )

    drill_parser = subparsers.add_parser(
        "drill",
        parents=[common_parser],
        help="total a selection of what dashboard_drilldown stored",
    )
    drill_parser.add_argument(
        "--output", required=True, help="the output folder of that run"
    )
    drill_parser.add_argument(
        "--first",
        type=date.fromisoformat,
        metavar="DATE",
        help="the first pickup date to include",
    )
    drill_parser.add_argument(
        "--last",
        type=date.fromisoformat,
        metavar="DATE",
        help="the last pickup date to include",
    )
    drill_parser.add_argument(
        "--locations",
        type=int,
        nargs="+",
        metavar="ID",
        help="the pickup locations to include",
    )
    drill_parser.add_argument(
        "--by",
        nargs="+",
        choices=DIMENSIONS,
        default=[],
        help="give one row per value of these columns",
    )
    return parser


def _build_query_kwargs(
    query: Callable, args: argparse.Namespace, config: AuditConfig
) -> dict[str, Any]:
    """Build the query's keyword arguments. Raise ValueError for options the query does not accept."""
    optional_kwargs = {
        "output_dir": args.output,
        "config": args.config and config,
        "pace": args.poll_every and TriggerConfig(poll_every=args.poll_every),
    }
    query_kwargs = {
        name: value for name, value in optional_kwargs.items() if value
    } | dict(args.set)
    if unsupported := query_kwargs.keys() - (
        inspect.signature(query).parameters.keys() - {"spark", "data_dir"}
    ):
        raise ValueError(f"{args.query} takes no {', '.join(sorted(unsupported))}")
    return query_kwargs


def _build_result(args: argparse.Namespace) -> DataFrame:
    if args.command == "drill":
        spark = build_session(args.master)
        selection_df = read_selection(
            spark, args.output, args.first, args.last, args.locations
        )
        return (
            roll_up(selection_df, args.by).orderBy(args.by)
            if args.by
            else roll_up(selection_df)
        )
    config = (
        AuditConfig.from_json(args.config.read_text())
        if args.config
        else DEFAULT_CONFIG
    )
    if args.command == "show":
        return VIEWS[args.view](
            ResultStore(build_session(args.master), args.output, config)
        )
    query = catalog.queries()[args.query]
    query_kwargs = _build_query_kwargs(query, args, config)
    spark = build_session(args.master)
    if not files.exists(spark, args.data):
        raise FileNotFoundError(f"There is no data folder {args.data}")
    tune_shuffle_partitions(spark, args.data)
    return query(spark, args.data, **query_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tollgauge").setLevel(logging.INFO)
    try:
        result_df = _build_result(args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tollgauge: {error}") from error
    if args.save:
        result_df.write.parquet(args.save)
    elif args.csv:
        export_csv(result_df, args.csv)
    else:
        result_df.show(args.rows, truncate=False)
