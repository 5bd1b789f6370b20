"""Command-line interface: ``python -m dwellmap {analyze,set-up,nightly,restore,query,list}``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from dwellmap.operators.scores import utc_today
from dwellmap.plans import nightly, restoring
from dwellmap.plans.analysis import Run, analyze
from dwellmap.plans.score_log import LogMode
from dwellmap.queries import jobs, maps, models, privacy, reports, scores, streams
from dwellmap.rules import REPAIRED_TAGS, RatioRules, ScoreRules, TagLists
from dwellmap.session import build_session
from dwellmap.sources.parquet import ParquetFolder, load_tables
from dwellmap.sources.store import Store
from dwellmap.sources.tables import MAP_CHANGES, REPORT_UPLOADS


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in (scores, reports, maps, jobs, privacy, streams, models)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dwellmap", description="Exposure scores for zones."
    )
    subparsers = parser.add_subparsers(required=True)

    job_parser = subparsers.add_parser(
        "analyze", help="refresh the zones and log their scores"
    )
    job_parser.set_defaults(command=_analyze)
    job_parser.add_argument("tables", help="folder of input tables")
    job_parser.add_argument("store", help="folder for the zones, links and score log")
    job_parser.add_argument(
        "--run-id", help="give the id of a stopped run to resume it"
    )
    job_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today in UTC"
    )
    job_parser.add_argument(
        "--log-mode", type=LogMode, choices=list(LogMode), default=LogMode.APPEND
    )
    job_parser.add_argument("--min-reports", type=int, default=ScoreRules.min_reports)
    job_parser.add_argument("--exponent", type=float, default=ScoreRules.exponent)
    job_parser.add_argument("--cap", type=float, help="the highest score given")
    job_parser.add_argument(
        "--per-user", action="store_true", help="count users of equal weight too"
    )
    job_parser.add_argument(
        "--daily", action="store_true", help="score each date by itself"
    )
    job_parser.add_argument(
        "--plain-areas", action="store_true", help="rate zones by true area totals"
    )
    job_parser.add_argument(
        "--repaired-tags", action="store_true", help="use the corrected tag lists"
    )
    for category in ("outdoor", "commercial", "house"):
        job_parser.add_argument(
            f"--{category}-weight",
            type=float,
            default=getattr(RatioRules, f"{category}_weight"),
        )

    for name, handler, help_text in (
        (
            "set-up",
            _set_up,
            "do a whole run, and save all that nightly updates build on",
        ),
        ("nightly", _nightly, "take the waiting uploads and map edits into a store"),
    ):
        job_parser = subparsers.add_parser(name, help=help_text)
        job_parser.set_defaults(command=handler)
        job_parser.add_argument("tables", help="folder of input tables")
        job_parser.add_argument("store", help="folder of the saved tables")
        job_parser.add_argument(
            "--run-date", type=date.fromisoformat, default=utc_today(), help="in UTC"
        )

    restore_parser = subparsers.add_parser(
        "restore", help="undo the nights since an earlier version"
    )
    restore_parser.set_defaults(command=_restore)
    restore_parser.add_argument("store", help="folder of the saved tables")
    restore_parser.add_argument(
        "version", type=int, help="as printed by set-up or nightly"
    )

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.set_defaults(command=_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("tables", help="folder of input tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result; default: show its first rows"
    )
    query_parser.add_argument(
        "--store", help="a new folder for the tables that the query saves"
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list
    )
    return parser


def _analyze(arguments: argparse.Namespace) -> None:
    run = Run(
        ratio_rules=RatioRules(
            arguments.outdoor_weight,
            arguments.commercial_weight,
            arguments.house_weight,
            arguments.plain_areas,
            REPAIRED_TAGS if arguments.repaired_tags else TagLists(),
        ),
        score_rules=ScoreRules(
            arguments.min_reports,
            arguments.exponent,
            arguments.per_user,
            arguments.daily,
            arguments.cap,
        ),
        log_mode=arguments.log_mode,
    )
    run = replace(
        run,
        run_id=arguments.run_id or run.run_id,
        run_date=arguments.run_date or run.run_date,
    )
    print(f"run id: {run.run_id}", flush=True)
    spark = build_session()
    logged_scores = analyze(
        ParquetFolder(spark, arguments.tables), Store(spark, arguments.store), run
    )
    print(f"logged {logged_scores.count()} scores")


def _set_up(arguments: argparse.Namespace) -> None:
    store = Store.fresh(build_session(), "nightly", arguments.store)
    nightly.bootstrap_store(
        ParquetFolder(store.spark, arguments.tables), store, Run(arguments.run_date)
    )
    print(f"published version {store.version}")


def _nightly(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.store)
    pending_updates = load_tables(
        store.spark, arguments.tables, REPORT_UPLOADS, MAP_CHANGES
    )
    nightly.run_nightly_update(store, *pending_updates, arguments.run_date)
    print(f"published version {store.version}")


def _restore(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.store)
    restoring.restore_version(store, arguments.version)
    print(f"published version {store.version}")


def _query(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    if arguments.store:
        if "store_path" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{arguments.name} saves no tables, so it takes no --store"
            )
        query = partial(query, store_path=arguments.store)
    result = query(build_session(), arguments.tables)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


if __name__ == "__main__":
    main()
