"""CLI entry point: `python -m riskloom {list,run,stage,sql}`. Cluster settings come from the Spark configuration."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.errors import MissingInputError, SchemaError, SizeLimitError
from riskloom.jobs import fraud, ledger
from riskloom.plans.catalog import PLANS
from riskloom.session import build_session
from riskloom.sources.store import Store


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--master", help="Spark master URL")
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    params_parser = argparse.ArgumentParser(add_help=False)
    params_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    parser = argparse.ArgumentParser(
        prog="riskloom", description="Fraud analytics and prompt screening on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the plans")

    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser, params_parser],
        help="run a plan on a folder of input tables",
    )
    run_parser.add_argument("plan", choices=PLANS, metavar="plan")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="where the plan's outputs go, or its result if it writes none itself",
    )

    stage_parser = subparsers.add_parser(
        "stage", parents=[common_parser], help="run one stage of the fraud pipeline"
    )
    stage_parser.add_argument("stage", choices=fraud.STAGES)
    stage_parser.add_argument("deliveries")
    stage_parser.add_argument("output")

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser, params_parser],
        help="query the published table, `transactions`",
    )
    sql_parser.add_argument("output")
    sql_parser.add_argument("statement")
    return parser


def _run_plan(args: argparse.Namespace) -> DataFrame:
    spark = build_session(args.master)
    if args.command == "stage":
        return fraud.run_stage(args.stage, args.deliveries, Store(spark, args.output))
    params = dict(args.set)
    if args.command == "sql":
        ledger.open_transactions(Store(spark, args.output))
        return spark.sql(args.statement, params)
    plan = PLANS[args.plan]
    if "output_dir" in inspect.signature(plan).parameters:
        return plan(spark, args.data_dir, output_dir=args.output, **params)
    result_df = plan(spark, args.data_dir, **params)
    return (
        Store(spark, args.output).write(args.plan, result_df)
        if args.output
        else result_df
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:34}{plan.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        _run_plan(args).show(args.show, truncate=60)
    except (MissingInputError, SchemaError, SizeLimitError) as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
