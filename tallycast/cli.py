"""Run a tallycast job: ``python -m tallycast <job> <locations> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tallycast.operators.relational import top_n_rows
from tallycast.plans.leads import jobs as leads
from tallycast.plans.loans import jobs as loans
from tallycast.plans.sales import jobs as sales
from tallycast.session import build_session
from tallycast.sources import inference, ingest
from tallycast.sources.delimited import MISSING_TOKENS_CONF_KEY
from tallycast.streaming.leads import score_arriving_leads
from tallycast.streaming.quotes import (
    quote_arriving_applications,
    total_arriving_applications,
)
from tallycast.streaming.sales import merge_arriving_corrections, track_stock_outs

JOBS: dict[str, Callable[..., DataFrame]] = {
    "files-ingest": inference.ingest_undeclared_files,
    "records-ingest": inference.ingest_undeclared_records,
    "leads-ingest": ingest.ingest_leads,
    "leads-prepare": leads.prepare,
    "leads-feature-blocks": leads.build_feature_blocks,
    "leads-segment": leads.segment,
    "leads-tune": leads.tune,
    "leads-train": leads.train,
    "leads-retrain": leads.retrain,
    "leads-evaluate": leads.evaluate,
    "leads-score": leads.score,
    "leads-dashboard": leads.publish_dashboard,
    "leads-refresh": leads.refresh,
    "leads-stream-scores": score_arriving_leads,
    "sales-ingest": ingest.ingest_sales,
    "sales-correct": sales.merge_corrections,
    "sales-refresh-features": sales.refresh_features,
    "sales-demand-curves": sales.fit_demand_curves,
    "sales-smooth": sales.smooth_demand,
    "sales-train": sales.train,
    "sales-review": sales.review_models,
    "sales-train-listed": sales.train_listed,
    "sales-evaluate": sales.evaluate,
    "sales-evaluate-horizon": sales.evaluate_horizon,
    "sales-next-day": sales.forecast_next_day,
    "sales-forecast": sales.forecast,
    "sales-write-back": sales.write_back,
    "sales-refresh": sales.refresh,
    "sales-stream-corrections": merge_arriving_corrections,
    "sales-stream-alerts": track_stock_outs,
    "loans-ingest": ingest.ingest_loans,
    "loans-profile": loans.profile,
    "loans-hold-out": loans.hold_out,
    "loans-datamarts": loans.build_datamarts,
    "loans-tune": loans.tune,
    "loans-train": loans.train,
    "loans-train-until-stalled": loans.train_until_stalled,
    "loans-retrain": loans.retrain,
    "loans-evaluate": loans.evaluate,
    "loans-score": loans.score,
    "loans-quote": loans.quote,
    "loans-drift": loans.measure_drift,
    "loans-refresh": loans.refresh,
    "loans-stream-quotes": quote_arriving_applications,
    "loans-stream-totals": total_arriving_applications,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Required job parameters become positional arguments, and parameters with defaults become options.
    """
    parser = argparse.ArgumentParser(
        prog="tallycast", description="Lead scoring, sales forecasts and credit risk."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print the result's first rows",
        )
        subparser.add_argument(
            "--missing",
            metavar="TEXTS",
            help="comma-separated texts that mean missing in .csv input",
        )
        for parameter, default in _get_parameter_defaults(job).items():
            if is_dataclass(default):
                group = subparser.add_argument_group(parameter, inspect.getdoc(default))
                for setting in asdict(default).items():
                    _add_argument(group.add_argument, *setting)
            else:
                _add_argument(subparser.add_argument, parameter, default)
    return parser


def _get_parameter_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]
    }


def _add_argument(add_fn: Callable[..., object], name: str, default: object) -> None:
    option = f"--{name.replace('_', '-')}"
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if default is inspect.Parameter.empty:
        add_fn(name)
    elif isinstance(default, bool):
        add_fn(option, action=argparse.BooleanOptionalAction, **common_kwargs)
    elif isinstance(default, tuple):
        add_fn(
            option,
            nargs="*",
            type=type(default[0]) if default else str,
            **common_kwargs,
        )
    else:
        add_fn(option, type=str if default is None else type(default), **common_kwargs)


def build_job_kwargs(
    job: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, object]:
    """Build the job's keyword arguments, reconstructing each settings dataclass from its CLI options."""
    values = vars(args)
    return {
        name: (
            replace(default, **{key: values[key] for key in asdict(default)})
            if is_dataclass(default)
            else values[name]
        )
        for name, default in _get_parameter_defaults(job).items()
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified on the command line."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallycast").setLevel(logging.INFO)
    spark = spark or build_session(f"tallycast {args.job}")
    job = JOBS[args.job]
    if args.missing is not None:
        spark.conf.set(MISSING_TOKENS_CONF_KEY, args.missing)
    try:
        result = job(spark, **build_job_kwargs(job, args))
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(2, f"tallycast {args.job}: {exc}\n")
    if args.show:
        top_n_rows(result, args.show).show(args.show)
