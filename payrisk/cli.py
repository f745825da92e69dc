"""Command-line interface: ``python -m payrisk <command> --help``."""

import argparse
import importlib
import json
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from payrisk.jobs import (
    explanation,
    exploration,
    scoring,
    staging,
    training,
    univariate,
)
from payrisk.jobs.refresh import FeatureStore, ProfileStore
from payrisk.models.variants import (
    BOOSTED_ENGINEERED,
    MAX_BOOSTING_ROWS,
    VARIANTS,
    load_model,
)
from payrisk.operators.splits import TEST_SHARE
from payrisk.plans.tables import load_customers, scoring_table_with_history
from payrisk.session import build_session
from payrisk.sources.warehouse import Warehouse
from payrisk.streaming.history import CustomerHistoryStream, DefaultRateStream
from payrisk.streaming.open_invoices import (
    EnrichmentStream,
    ScoringStream,
    SettlementStream,
)
from payrisk.streaming.staging import InvoiceStagingStream

# Maps each stream name to its job class and a function that builds the extra constructor arguments.
STREAM_REGISTRY = {
    "stage": (InvoiceStagingStream, lambda source, model_dir: []),
    "default-rate": (DefaultRateStream, lambda source, model_dir: []),
    "history": (CustomerHistoryStream, lambda source, model_dir: []),
    "enrich": (EnrichmentStream, lambda source, model_dir: [load_customers(source)]),
    "score": (
        ScoringStream,
        lambda source, model_dir: [model_dir, source.invoices, load_customers(source)],
    ),
    "settle": (SettlementStream, lambda source, model_dir: [source.open_invoices]),
}

CLI_OPTIONS = {
    "--raw": {"required": True, "help": "folder of the delimited source files"},
    "--processed": {"required": True, "help": "folder of the Parquet tables"},
    "--output": {"required": True, "help": "folder for the results"},
    "--model": {
        "default": "trained",
        "help": "output folder of an earlier 'train' (default: %(default)s)",
    },
    "--sep": {
        "default": ";",
        "help": "field separator of the raw files (default: %(default)s)",
    },
    "--raw-names": {
        "help": "JSON file that maps table and column names to those used in the raw folder"
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted text; each file is then one task",
    },
    "--test-share": {
        "type": float,
        "default": TEST_SHARE,
        "help": "share of the latest invoices to hold out",
    },
    "--variants": {
        "nargs": "+",
        "choices": [variant.name for variant in VARIANTS],
        "help": "default: all",
    },
    "--by-customer": {
        "nargs": "+",
        "default": [],
        "help": "variants to test on held-out customers instead",
    },
    "--max-training-rows": {
        "type": int,
        "help": f"fit classifiers on a sample of this size (default: {MAX_BOOSTING_ROWS:,} for trees, else all rows)",
    },
    "--save": {
        "default": BOOSTED_ENGINEERED.name,
        "help": "the variant to save (default: %(default)s)",
    },
    "--use-history": {
        "action": "store_true",
        "help": "continue the features from each customer's past invoices",
    },
    "store": {"choices": ["features", "profile"]},
    "--delivery": {
        "required": True,
        "help": "Parquet file or folder; its path is also its name",
    },
    "stream": {"choices": STREAM_REGISTRY},
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--interval": {
        "help": "keep running with a batch this often, such as '1 minute'; default: stop when caught up"
    },
    "name": {
        "help": "module and function in payrisk.plans, such as quality.table_profile"
    },
    "--write-to": {"help": "folder to store the whole result in, as a Parquet table"},
}


def stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the raw registry, profile and invoices, and write them as Parquet tables."""
    warehouse = _create_warehouse_with_raw_zone(spark, args)
    return staging.clean_and_stage(
        *staging.read_raw(warehouse, staging.HISTORICAL_TABLES, args.sep), warehouse
    )


def explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write summary statistics, chart data, correlations and weight-of-evidence tables for the training invoices."""
    source = Warehouse(spark, args.processed)
    target = Warehouse(spark, args.output)
    univariate.describe_measures(
        source.invoices, source.registry, source.profile, target, args.test_share
    )
    report = exploration.explore(
        source.invoices, load_customers(source), target, args.test_share
    )
    return (
        report.where("is_total")
        .select("feature", "n_obs", "bad_row_pct", "iv")
        .orderBy("iv", ascending=False)
    )


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the model variants on the latest invoices and save one."""
    source = Warehouse(spark, args.processed)
    target = Warehouse(spark, args.output)
    variants = [
        variant
        for variant in VARIANTS
        if not args.variants or variant.name in args.variants
    ]
    if args.max_training_rows is not None:
        variants = [
            replace(variant, max_training_rows=args.max_training_rows)
            for variant in variants
        ]
    training_args = variants, args.save, args.test_share, args.by_customer
    return training.compare_and_save(
        source.invoices, load_customers(source), target, *training_args
    ).orderBy("place")


def explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank the features of a saved model by coefficient or by Shapley value."""
    source = Warehouse(spark, args.processed)
    target = Warehouse(spark, args.output)
    model = load_model(spark, args.model)
    importance = explanation.explain_model(
        model, source.invoices, load_customers(source), target, args.test_share
    )
    return importance.orderBy("place")


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage the raw files and write a default probability for every open invoice."""
    warehouse = _create_warehouse_with_raw_zone(spark, args)
    return scoring.score_raw_files(
        warehouse, args.model, args.output, args.use_history, args.sep
    )


def worklist(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank each month's open invoices by risk for collections, using a saved model."""
    scores = scoring.score_invoices(
        load_model(spark, args.model), scoring_table_with_history(spark, args.processed)
    )
    return (
        Warehouse(spark, args.output)
        .write("worklist", scoring.worklist(scores))
        .orderBy("place", "ref_month")
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a batch of invoices into the feature store, or upsert a batch of updates into the profile store."""
    source = Warehouse(spark, args.processed)
    batch_df = spark.read.parquet(args.delivery)
    if args.store == "features":
        store = FeatureStore(spark, args.output)
        store.apply(args.delivery, batch_df, load_customers(source))
    else:
        store = ProfileStore(spark, args.output)
        store.create(source.profile, source.registry)
        store.merge(batch_df, source.registry)
    return store.read()


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table as files arrive in the inbox directory."""
    job_cls, get_extra_args = STREAM_REGISTRY[args.stream]
    job = job_cls(
        spark,
        args.output,
        *get_extra_args(Warehouse(spark, args.processed), args.model),
    )
    job.start(job.read_inbox(args.inbox), args.interval).awaitTermination()
    return job.read()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the predefined queries."""
    module_name, _, function_name = args.name.partition(".")
    try:
        query_fn = getattr(
            importlib.import_module(f"payrisk.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(
            f"No query {args.name!r}; the README lists them as module.function"
        ) from None
    result = query_fn(spark, args.processed)
    return (
        Warehouse(spark, args.write_to).write(function_name, result)
        if args.write_to
        else result
    )


COMMAND_OPTIONS = {
    stage: ["--raw", "--processed", "--sep", "--raw-names", "--multi-line"],
    explore: ["--processed", "--output", "--test-share"],
    train: [
        "--processed",
        "--output",
        "--test-share",
        "--variants",
        "--save",
        "--by-customer",
        "--max-training-rows",
    ],
    explain: ["--processed", "--model", "--output", "--test-share"],
    score: [
        "--raw",
        "--processed",
        "--model",
        "--output",
        "--use-history",
        "--sep",
        "--raw-names",
        "--multi-line",
    ],
    worklist: ["--processed", "--model", "--output"],
    refresh: ["store", "--delivery", "--processed", "--output"],
    stream: ["stream", "--inbox", "--processed", "--output", "--model", "--interval"],
    query: ["name", "--processed", "--write-to"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="payrisk", description="Late-payment risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMAND_OPTIONS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **CLI_OPTIONS[option])
    args = parser.parse_args(argv)
    args.command(build_session(), args).show(truncate=40)


def _create_warehouse_with_raw_zone(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    raw_names = (
        json.loads(Path(args.raw_names).read_text(encoding="utf-8"))
        if args.raw_names
        else {}
    )
    return Warehouse(spark, args.processed, args.raw, raw_names, args.multi_line)
