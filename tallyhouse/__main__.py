"""Command-line interface: ``python -m tallyhouse {list, run, backfill, query}``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from tallyhouse.plans.catalog import find_queries
from tallyhouse.plans.traffic.compaction import compact_traffic_facts
from tallyhouse.plans.traffic.facts import PAGE_FACTS
from tallyhouse.plans.warehouse.backfills import BACKFILLS, backfill_summaries
from tallyhouse.plans.warehouse.delivery import deliver
from tallyhouse.plans.warehouse.jobs import (
    JOBS,
    LAYER_JOBS,
    compact_summaries,
    count_output_rows,
    run_jobs,
    with_dependencies,
)
from tallyhouse.session import build_session
from tallyhouse.sinks.broker import KafkaBroker
from tallyhouse.sinks.serving import ServingDatabase
from tallyhouse.sinks.tables import write_table
from tallyhouse.sources.broker import BrokerInputs
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.rules import DIMENSION_RULES, FACT_RULES, RuleSnapshot
from tallyhouse.streaming.warehouse import RunMode, Warehouse


def list_command(options: argparse.Namespace) -> None:
    """Show the streaming jobs and the queries."""
    groups = {
        "Streaming jobs": {name: job.run for name, job in JOBS.items()},
        "Queries": find_queries(),
    }
    for title, functions in groups.items():
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:<30}{inspect.getdoc(function).splitlines()[0]}")


def run_command(options: argparse.Namespace) -> None:
    """Start or resume streaming jobs."""
    spark = build_session()
    broker = KafkaBroker(options.kafka) if options.kafka else None
    if broker:
        inputs = BrokerInputs(spark, options.input, broker=broker)
    else:
        inputs = Inputs(spark, options.input, files_per_batch=options.files_per_batch)
    as_of = inputs.clock.millis_at(options.rules_as_of) if options.rules_as_of else 0
    rule_paths = {
        DIMENSION_RULES.log: options.dim_rules,
        FACT_RULES.log: options.fact_rules,
    }
    warehouse = Warehouse(
        inputs,
        options.output,
        options.progress,
        RunMode(options.mode),
        rule_tables={
            feed: RuleSnapshot(spark.read.parquet(path), as_of)
            for feed, path in rule_paths.items()
            if path
        },
        run_date=options.run_date,
        synced_lookups=options.synced_lookups,
    )

    requested_jobs = options.jobs or list(LAYER_JOBS)
    jobs = sorted(
        set(requested_jobs) if options.alone else with_dependencies(requested_jobs)
    )
    if options.compact:
        _require_consumers_caught_up(warehouse, jobs, publishes=broker is not None)
    run_jobs(warehouse, jobs)
    deliver(
        warehouse,
        jobs,
        broker,
        ServingDatabase(options.serving) if options.serving else None,
    )
    if warehouse.mode is RunMode.LIVE:
        warehouse.await_failure()
        return
    if options.compact:
        for directory in compact_traffic_facts(warehouse) + compact_summaries(
            warehouse, jobs
        ):
            print(f"replaced: {directory}")
    count_output_rows(warehouse, jobs).show(len(jobs), truncate=False)


def _require_consumers_caught_up(
    warehouse: Warehouse, jobs: Sequence[str], publishes: bool
) -> None:
    """Exit unless the run is bounded and includes every checkpointed consumer of the traffic facts.

    Compaction replaces files, so all downstream consumers must have read them first.
    """
    excluded = [
        name
        for name, job in JOBS.items()
        if "dwd_traffic_split" in job.after and name not in jobs
    ]
    excluded += [] if publishes else [f"{PAGE_FACTS.name}/publish"]
    lagging = [name for name in excluded if (warehouse.progress / name).exists()]
    if lagging or warehouse.mode is RunMode.LIVE:
        raise SystemExit(
            f"--compact needs a run that ends and includes all readers of the traffic facts: {lagging}"
        )


def backfill_command(options: argparse.Namespace) -> None:
    """Rebuild days of the summaries from the whole logs, recovering the rows that arrived too late."""
    warehouse = Warehouse(
        Inputs(build_session(), options.input),
        options.output,
        synced_lookups=options.synced_lookups,
    )
    report = backfill_summaries(
        warehouse, options.summaries or BACKFILLS, options.first_day, options.last_day
    )
    report.orderBy("summary", "cur_date").show(truncate=False)


def query_command(options: argparse.Namespace) -> None:
    """Run one query over the whole input and show its first rows."""
    query = find_queries()[options.name]
    spark = build_session()
    if "output_dir" in inspect.signature(query).parameters:
        result = query(spark, options.input, output_dir=options.output)
    else:
        result = write_table(query(spark, options.input), options.output, options.name)
    result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A real-time shop warehouse on PySpark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help=list_command.__doc__).set_defaults(
        command=list_command
    )

    run = commands.add_parser("run", help=run_command.__doc__)
    run.set_defaults(command=run_command)
    run.add_argument(
        "jobs",
        nargs="*",
        choices=JOBS,
        metavar="JOB",
        help="default: the jobs of all layers",
    )
    run.add_argument("--input", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", required=True, help="folder for the warehouse's tables"
    )
    run.add_argument(
        "--progress",
        help="folder for checkpoints and state; default: <output>/_progress",
    )
    run.add_argument(
        "--mode",
        choices=[mode.value for mode in RunMode],
        default=RunMode.CATCH_UP.value,
    )
    run.add_argument(
        "--alone",
        action="store_true",
        help="do not also run the jobs that the named ones read from",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        default=Inputs.files_per_batch,
        help="log files per instalment",
    )
    run.add_argument(
        "--dim-rules", metavar="PARQUET", help="the dimension rules to start from"
    )
    run.add_argument(
        "--fact-rules", metavar="PARQUET", help="the fact rules to start from"
    )
    run.add_argument(
        "--rules-as-of",
        metavar="TIME",
        help="when those rules were copied, on the shop's clock",
    )
    run.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="a cur_date in place of each window's own day",
    )
    run.add_argument(
        "--compact",
        action="store_true",
        help="afterwards, merge small files of traffic facts and summaries",
    )
    run.add_argument(
        "--synced-lookups",
        action="store_true",
        help="look dimensions up in what dim_sync stores",
    )
    run.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="read the logs from Kafka and publish the facts to it",
    )
    run.add_argument(
        "--serving",
        metavar="JDBC_URL",
        help="also load the summaries into this database",
    )

    backfill = commands.add_parser("backfill", help=backfill_command.__doc__)
    backfill.set_defaults(command=backfill_command)
    backfill.add_argument(
        "summaries",
        nargs="*",
        choices=BACKFILLS,
        metavar="SUMMARY",
        help="default: all",
    )
    backfill.add_argument("--input", required=True, help="folder of the input tables")
    backfill.add_argument(
        "--output", required=True, help="folder of the warehouse's tables"
    )
    backfill.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    backfill.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    backfill.add_argument(
        "--synced-lookups",
        action="store_true",
        help="look dimensions up in what dim_sync stores",
    )

    query = commands.add_parser("query", help=query_command.__doc__)
    query.set_defaults(command=query_command)
    query.add_argument("name", choices=find_queries(), metavar="QUERY")
    query.add_argument("--input", required=True, help="folder of the input tables")
    query.add_argument("--output", help="folder in which to keep the query's tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.command(options)


if __name__ == "__main__":
    main()
