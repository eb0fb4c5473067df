"""The command line: `python -m rankloom <command>`, or the same through spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rankloom import queries
from rankloom.features.encoder import Encoder
from rankloom.features.spec import SPLIT_COLUMN, Hook
from rankloom.operators.metrics import Scores
from rankloom.plans import tuning
from rankloom.plans.config import Configuration, read_settings
from rankloom.plans.dataset import build_dataset, get_dataset_folder
from rankloom.plans.experiment import result_table, run_experiment
from rankloom.plans.prediction import Predictor
from rankloom.plans.raw_log import prepare_raw_log
from rankloom.session import create_session
from rankloom.sources.parquet import read_parquet
from rankloom.sources.raw_layout import IMPRESSION_LOG_LAYOUT, RawLayout
from rankloom.sources.vocabulary_files import read_vocabularies, write_vocabularies
from rankloom.storage import Location

MAX_DISPLAY_ROWS = 50


def prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean a raw impression log and split it in time order."""
    layout = (
        RawLayout.from_config(read_settings(args.layout))
        if args.layout
        else IMPRESSION_LOG_LAYOUT
    )
    ratios = args.train_ratio, args.valid_ratio
    prepared = prepare_raw_log(spark, args.source, args.folder, layout, *ratios)
    return prepared.rows.groupBy(SPLIT_COLUMN).count()


def build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and encode a configured dataset, or finish a build that stopped."""
    config = Configuration.read(args.config).dataset(args.dataset_id)
    return (
        build_dataset(spark, config, _load_hooks(args))
        .rows.groupBy(SPLIT_COLUMN)
        .count()
    )


def export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a built dataset's vocabularies as JSON lines per feature."""
    config = Configuration.read(args.config).dataset(args.dataset_id)
    state = get_dataset_folder(spark, config) / "state"
    folder = Location(spark, args.folder)
    write_vocabularies(Encoder.load(state, args.dataset_id, _load_hooks(args)), folder)
    return read_vocabularies(folder).groupBy("feature").count()


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a configured experiment and record its metrics."""
    configuration = Configuration.read(args.config)
    run_experiment(spark, configuration, args.exp_id, _load_hooks(args))
    results = result_table(spark, configuration.model(args.exp_id)).read()
    return (
        results.where(results.exp_id == args.exp_id)
        .orderBy("recorded_at")
        .drop("command")
    )


def tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run every combination of a search file that has no result yet."""
    search = tuning.Search.read(args.search)
    trials = search.run(spark, args.skip, args.at_once, _load_hooks(args))
    return tuning.build_trial_table(spark, trials)


def predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score Parquet rows with the model that an experiment saved."""
    predictor = Predictor.load(
        spark, Configuration.read(args.config), args.exp_id, _load_hooks(args)
    )
    return predictor.predict(read_parquet(spark, args.rows))


def evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute metrics of scored Parquet rows."""
    scored = read_parquet(spark, args.rows)
    scores = Scores.of(
        scored, args.label, args.score, args.by, args.group, args.tie_break
    )
    return scores.evaluate(args.metrics)


def job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job over a folder of the standard tables."""
    jobs = queries.discover_jobs()
    if args.name not in jobs:
        raise SystemExit(
            f"unknown job {args.name!r}; use one of {', '.join(sorted(jobs))}"
        )
    return jobs[args.name](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    main_parser = argparse.ArgumentParser(prog="rankloom")
    commands = main_parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name)
        added.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        if run in (build, export, train, tune, predict):
            added.add_argument(
                "--hooks", help="a module whose functions columns may name"
            )
        return added

    preparing = command(prepare, "source", "folder")
    preparing.add_argument(
        "--layout", help="a settings file that declares the log's columns"
    )
    preparing.add_argument("--train-ratio", type=float, default=0.8)
    preparing.add_argument("--valid-ratio", type=float, default=0.1)
    command(build, "config", "dataset_id")
    command(export, "config", "dataset_id", "folder")
    command(train, "config", "exp_id")
    searching = command(tune, "search")
    searching.add_argument(
        "--skip", nargs="+", default=[], help="experiment ids not to run"
    )
    searching.add_argument(
        "--at-once", type=int, default=4, help="experiments run side by side"
    )
    command(predict, "config", "exp_id", "rows")
    evaluating = command(evaluate, "rows", "label", "score")
    evaluating.add_argument("--metrics", nargs="+", default=["logloss", "AUC"])
    evaluating.add_argument(
        "--by", nargs="+", default=[], help="columns to report metrics by"
    )
    evaluating.add_argument("--group", help="the column that grouped metrics group by")
    evaluating.add_argument(
        "--tie-break", help="the column that ranks rows with equal scores"
    )
    command(job, "name", "data_dir")
    return main_parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rankloom").setLevel(logging.INFO)
    result = args.run(create_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=80)


def _load_hooks(args: argparse.Namespace) -> dict[str, Hook]:
    if not args.hooks:
        return {}
    return dict(
        inspect.getmembers(importlib.import_module(args.hooks), inspect.isfunction)
    )
