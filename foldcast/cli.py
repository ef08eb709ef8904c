"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foldcast.core.storage import join_path
from foldcast.core.tables import InputError, write_table
from foldcast.operators.boosting import Budget
from foldcast.operators.classification_metrics import METRICS
from foldcast.plans.catalog import discover_queries
from foldcast.plans.flats import ensemble
from foldcast.plans.flats.backtests import RECENT_FROM
from foldcast.plans.flats.features import N_FOLDS
from foldcast.plans.flats.forecast import FlatForecastJob
from foldcast.plans.flats.pricing import FlatPricingModel, write_prices
from foldcast.plans.houses import forecast as houses
from foldcast.plans.posts.classification import PostClassificationJob
from foldcast.plans.posts.features import WORDS_AND_CHARACTERS, WORDS_ONLY
from foldcast.session import build_session
from foldcast.sources.inputs import FORMATS, read_input
from foldcast.sources.schemas import DATASETS, FLATS, HOUSES, POSTS, Dataset
from foldcast.sources.upload_files import load_new_files
from foldcast.sources.uploads import UploadTable
from foldcast.streaming import flats as flat_streams
from foldcast.streaming import posts as post_streams
from foldcast.streaming.job import StreamJob
from foldcast.streaming.loss_logs import EarlyStoppingStream
from foldcast.streaming.uploads import UploadStream

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_STREAMS_WITHOUT_TRAINING = {
    "market-level": flat_streams.MarketLevelStream,
    "street-stats": flat_streams.StreetStatsStream,
    "term-counts": post_streams.TermCountStream,
    "early-stopping": EarlyStoppingStream,
}

# Streaming jobs that also read a training table, paired with that table's dataset.
_STREAMS_WITH_TRAINING = {
    "flat-features": (flat_streams.ScoringFeatureStream, FLATS),
    "flat-errors": (flat_streams.ErrorMonitorStream, FLATS),
    "post-labels": (post_streams.PostScoringStream, POSTS),
}

_UPLOAD_STREAMS = {f"upload-{name}": dataset for name, dataset in DATASETS.items()}


def _read_inputs(
    spark: SparkSession, args: Arguments, dataset: Dataset
) -> list[DataFrame]:
    return [
        read_input(spark, source, dataset, args.format)
        for source in (args.train, args.score)
    ]


def _resolve_budget(
    args: Arguments, full_budget: Budget, quick_budget: Budget
) -> Budget:
    cli_values = {"max_trees": args.trees, "step": args.step, "patience": args.patience}
    overrides = {name: value for name, value in cli_values.items() if value is not None}
    return replace(quick_budget if args.quick else full_budget, **overrides)


def _forecast_flats(spark: SparkSession, args: Arguments) -> None:
    """Forecast flat prices with three blended models."""
    budget = _resolve_budget(args, ensemble.FULL_BUDGET, ensemble.QUICK_BUDGET)
    job = FlatForecastJob(
        args.output, budget, n_folds=args.folds, recent_from=args.recent_from
    )
    job.run(
        *_read_inputs(spark, args, FLATS),
        resume=args.resume,
        fresh_start=args.fresh_start,
    )


def _train_flats(spark: SparkSession, args: Arguments) -> None:
    """Train the flat models and save them, for pricing listings later."""
    train_df = read_input(spark, args.train, FLATS, args.format)
    budget = _resolve_budget(args, ensemble.FULL_BUDGET, ensemble.QUICK_BUDGET)
    model = FlatPricingModel.train(train_df, args.output, budget, n_folds=args.folds)
    model.save(join_path(args.output, "model"))


def _price_flats(spark: SparkSession, args: Arguments) -> None:
    """Price listings with saved flat models, without any training data."""
    model = FlatPricingModel.load(spark, args.model)
    write_prices(model, read_input(spark, args.score, FLATS, args.format), args.output)


def _forecast_houses(spark: SparkSession, args: Arguments) -> None:
    """Forecast house prices with boosted trees."""
    budget = _resolve_budget(args, houses.FULL_BUDGET, houses.QUICK_BUDGET)
    houses.HouseForecastJob(args.output, budget).run(*_read_inputs(spark, args, HOUSES))


def _classify_posts(spark: SparkSession, args: Arguments) -> None:
    """Label posts as emergency reports or not."""
    variant = WORDS_ONLY if args.words_only else WORDS_AND_CHARACTERS
    PostClassificationJob(args.output, variant, args.metric).run(
        *_read_inputs(spark, args, POSTS)
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load new CSV files into a typed table and quarantine their bad records."""
    table = UploadTable(spark, args.output, DATASETS[args.dataset])
    load_new_files(spark, args.files, table)
    n_accepted = table.accepted().count()
    n_rejected = table.quarantine().count()
    logger.info("The table holds %d rows and its quarantine %d", n_accepted, n_rejected)


def _create_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    if args.job in _STREAMS_WITHOUT_TRAINING:
        return _STREAMS_WITHOUT_TRAINING[args.job](spark, args.output)
    if args.job in _UPLOAD_STREAMS:
        return UploadStream(spark, args.output, _UPLOAD_STREAMS[args.job])
    if args.train is None:
        raise InputError(f"the job {args.job} needs --train")
    job_cls, dataset = _STREAMS_WITH_TRAINING[args.job]
    return job_cls(
        spark, args.output, read_input(spark, args.train, dataset, args.format)
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from Parquet files that arrive in a folder."""
    job = _create_stream_job(spark, args)
    stream_df = job.arrivals(args.landing, args.files_per_batch)
    job.start(stream_df, args.every, args.partitions).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of Parquet tables and store its result."""
    query = discover_queries()[args.name]
    writes_files = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, args.data, **({"output_dir": args.output} if writes_files else {})
    )
    write_table(result_df, join_path(args.output, args.name)).show()


def _add_input_options(
    parser: argparse.ArgumentParser, flags: Sequence[str] = ("--train", "--score")
) -> None:
    help_text = {"--train": "labelled rows", "--score": "rows to predict"}
    for flag in flags:
        parser.add_argument(
            flag, required=True, help=f"{help_text[flag]}: a path or a table name"
        )
    parser.add_argument(
        "--format", choices=FORMATS, help="default: csv by suffix, else parquet"
    )


def _add_budget_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--quick", action="store_true", help="few trees with a large step"
    )
    parser.add_argument("--trees", type=int, help="the most trees of one model")
    parser.add_argument("--step", type=float, help="the weight of each further tree")
    parser.add_argument(
        "--patience", type=int, help="trees without improvement before stopping"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="foldcast")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for all results"
        )
        subparser.set_defaults(run=handler)
        return subparser

    flats = add_command("flats", _forecast_flats)
    _add_input_options(flats)
    _add_budget_options(flats)
    flats.add_argument(
        "--resume", action="store_true", help="reuse a complete set of checkpoints"
    )
    flats.add_argument(
        "--fresh-start", action="store_true", help="discard them, even if resuming"
    )
    flats.add_argument(
        "--folds", type=int, default=N_FOLDS, help="the number of time folds"
    )
    flats.add_argument(
        "--recent-from", default=RECENT_FROM, help="first month of the recent error"
    )

    training = add_command("train-flats", _train_flats)
    _add_input_options(training, ["--train"])
    _add_budget_options(training)
    training.add_argument(
        "--folds", type=int, default=N_FOLDS, help="the number of time folds"
    )

    pricing = add_command("price-flats", _price_flats)
    _add_input_options(pricing, ["--score"])
    pricing.add_argument(
        "--model", required=True, help="the folder 'model' of a training run"
    )

    house_parser = add_command("houses", _forecast_houses)
    _add_input_options(house_parser)
    _add_budget_options(house_parser)

    posts = add_command("posts", _classify_posts)
    _add_input_options(posts)
    posts.add_argument(
        "--words-only", action="store_true", help="plain cleaning, word features"
    )
    posts.add_argument(
        "--metric", choices=METRICS, default="f1", help="what the threshold serves"
    )

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("dataset", choices=DATASETS)
    ingest.add_argument(
        "--files", required=True, help="a CSV file, a folder or a glob pattern"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument(
        "job",
        choices=[*_STREAMS_WITHOUT_TRAINING, *_STREAMS_WITH_TRAINING, *_UPLOAD_STREAMS],
    )
    stream.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    stream.add_argument("--train", help="the training table, for jobs that need one")
    stream.add_argument(
        "--format", choices=FORMATS, help="the format of the training table"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--partitions", type=int, help="shuffle and state partitions of a batch"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--data", required=True, help="the folder that holds the tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foldcast").setLevel(logging.INFO)
    try:
        args.run(build_session("foldcast"), args)
    except InputError as error:
        logger.error("%s", error)
        return 2
    return 0
