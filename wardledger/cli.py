"""Run the payment job, or any other job, from the command line."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from wardledger.catalog import JOBS, accepts_parameter, summary
from wardledger.errors import WardledgerError
from wardledger.plans.payments import run_payment_job
from wardledger.rules import AS_WRITTEN, RULE_SETS
from wardledger.session import build_session
from wardledger.sources.results import replace_table
from wardledger.streaming.runner import TriggerConfig


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {summary(job)}")


def _run_payments(args: argparse.Namespace) -> None:
    on_invalid = "raise" if args.strict else "quarantine"
    rules = RULE_SETS[args.rules]
    spark = build_session()
    run = run_payment_job(
        spark, args.source, args.warehouse, rules, on_invalid, args.name
    )
    print(f"published {run.table.read().count()} payments to {run.table.path}")


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    cli_options = {
        "warehouse": args.warehouse,
        "folder": args.files,
        "pace": args.every,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := [name for name in options if not accepts_parameter(job, name)]:
        raise WardledgerError(f"{args.job} takes no {' and no '.join(unsupported)}")
    result = job(build_session(), args.source, **options)
    if args.output:
        print(f"published the result to {replace_table(result, args.output).path}")
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    pay_parser = subparsers.add_parser(
        "pay", help="price all spells and publish the payments"
    )
    pay_parser.add_argument("source", help="the staging folder, or catalog:SCHEMA")
    pay_parser.add_argument("warehouse", help="the folder of stored tables")
    pay_parser.add_argument("--rules", choices=RULE_SETS, default=AS_WRITTEN.name)
    pay_parser.add_argument(
        "--strict", action="store_true", help="fail if any row is bad"
    )
    pay_parser.add_argument(
        "--name", help="the name by which SQL reads the result, as SCHEMA.NAME"
    )
    pay_parser.set_defaults(action=_run_payments)

    run_parser = subparsers.add_parser("run", help="run any job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("source", help="the staging folder, or catalog:SCHEMA")
    run_parser.add_argument(
        "--warehouse", help="the folder of stored tables (default: a new one)"
    )
    run_parser.add_argument("--files", help="a folder of delivered text files to read")
    run_parser.add_argument(
        "--every", type=TriggerConfig, help="keep a stream running, such as '5 minutes'"
    )
    run_parser.add_argument(
        "--output", help="publish the result as a table instead of showing its start"
    )
    run_parser.set_defaults(action=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, or 1 on a ``WardledgerError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wardledger").setLevel(logging.INFO)
    try:
        args.action(args)
    except WardledgerError as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 0
