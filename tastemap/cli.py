"""Similar businesses and rating predictions on Spark.

Each job adds a version to OUTPUT and prints its path and report. Jobs are idempotent: a rerun resumes an
interrupted job and is a no-op for a completed one.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from tastemap.jobs import predict, preparation, similar, training
from tastemap.models.settings import BoostingSettings
from tastemap.names import STAR_SCALE
from tastemap.operators import (
    blend,
    evaluation,
    features,
    item_cf,
    jaccard,
    lsh,
    minhash,
    recency,
)
from tastemap.operators.item_cf import CfSettings
from tastemap.plans.catalog import all_queries
from tastemap.session import build_session
from tastemap.sources.inputs import DataFolder, load_ratings
from tastemap.sources.sinks import read_predictions
from tastemap.sources.versions import Version, VersionedFolder
from tastemap.workspace import working_files

Command = Callable[[SparkSession, argparse.Namespace], dict]

_PATH_ARG_HELP = {
    "ratings": "CSV of user, business and stars, with a header; or a .parquet table",
    "requests": "CSV of the users and businesses to score, with a header; or a .parquet table",
    "folder": "folder with the ratings CSV, user.json and business.json; or with their .parquet tables",
    "feed": "Parquet file or folder of live rating events",
    "predictions": "the csv folder of a prediction job",
    "labels": "the requests with their true stars",
    "data_dir": "folder of .parquet tables",
    "output": "folder to which a version is added",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "query"
        and args.interval
        and not all_queries()[args.name].takes("interval")
    ):
        parser.error(f"--interval is for streaming queries, and {args.name} is none")
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28} {query.purpose}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastemap").setLevel(logging.INFO)
    spark = build_session(f"tastemap {args.command}")
    with working_files(spark):
        print(json.dumps(args.run(spark, args)))


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build a data folder from stored and live ratings, with each user's latest ones held out for validation."""
    data = DataFolder.of(spark, args.folder, args.ratings_file, args.member_since_key)
    return _read_report(
        preparation.prepare_data_folder(
            spark, data, args.feed, args.output, args.holdout_pct
        )
    )


def _run_similar_items(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Find the pairs of businesses with similar raters."""
    lsh_params = (args.threshold, args.num_hashes, args.rows_per_band, args.seed)
    return _read_report(
        similar.find_similar_items(spark, args.ratings, args.output, *lsh_params)
    )


def _run_item_cf(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Predict stars by item-based collaborative filtering."""
    return _read_report(
        predict.predict_item_cf(
            spark, args.ratings, args.requests, args.output, _cf_settings(args)
        )
    )


def _run_model(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Predict stars with boosted trees over profile features."""
    return _read_report(predict.predict_model(spark, *_model_arguments(spark, args)))


def _run_hybrid(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Predict stars as a blend of collaborative filtering and boosted trees."""
    return _read_report(
        predict.predict_hybrid(
            spark, *_model_arguments(spark, args), _cf_settings(args), args.alpha
        )
    )


def _run_cross_validate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Cross-validate boosted trees on the ratings, then save the model as an MLlib pipeline."""
    data = DataFolder.of(spark, args.folder, args.ratings_file, args.member_since_key)
    options = _boosting_settings(args), args.as_of_year, args.n_folds
    return _read_report(training.cross_validate(spark, data, args.output, *options))


def _run_rmse(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Evaluate saved predictions against the true ratings."""
    predictions = read_predictions(spark, args.predictions)
    labels = load_ratings(spark, args.labels)
    return evaluation.evaluate_predictions(predictions, labels).first().asDict()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a built-in query, writing its result to OUTPUT/result and its state to OUTPUT/state."""
    query = all_queries()[args.name]
    options = {"output": f"{args.output}/state", "interval": args.interval}
    result = query.run(
        spark,
        args.data_dir,
        **{name: value for name, value in options.items() if query.takes(name)},
    )
    version = VersionedFolder(spark, f"{args.output}/result").add(
        args.name, lambda v: v.write_table(result)
    )
    return {"path": version.path, "n_rows": version.read_table().count()}


def _read_report(version: Version) -> dict:
    return {"path": version.path, **version.read_json()}


def _cf_settings(args: argparse.Namespace) -> CfSettings:
    return CfSettings(
        args.k,
        args.min_common,
        args.on_no_overlap,
        clamp=STAR_SCALE if args.clamp else None,
    )


def _boosting_settings(args: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{name: getattr(args, name) for name in asdict(BoostingSettings())}
    )


def _model_arguments(spark: SparkSession, args: argparse.Namespace) -> tuple:
    data = DataFolder.of(spark, args.folder, args.ratings_file, args.member_since_key)
    return data, args.requests, args.output, _boosting_settings(args), args.as_of_year


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastemap", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Command, path_args: Sequence[str], **defaults: object
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if run is _run_query:
            command.add_argument(
                "name",
                choices=all_queries(),
                metavar="name",
                help="see the list command",
            )
        for path_arg in path_args:
            command.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        return command

    lsh_opts = {
        "threshold": jaccard.THRESHOLD,
        "num_hashes": minhash.NUM_HASHES,
        "rows_per_band": lsh.ROWS_PER_BAND,
    }
    cf_opts = {"k": CfSettings.k, "min_common": CfSettings.min_common}
    input_opts = {
        "ratings_file": "ratings.csv",
        "member_since_key": DataFolder.member_since_key,
    }
    model_opts = {
        **input_opts,
        "as_of_year": features.AS_OF_YEAR,
        **asdict(BoostingSettings()),
    }
    add_command(
        "prepare",
        _run_prepare,
        ["folder", "feed", "output"],
        **input_opts,
        holdout_pct=recency.HOLDOUT_PCT,
    )
    add_command(
        "similar-items",
        _run_similar_items,
        ["ratings", "output"],
        **lsh_opts,
        seed=minhash.SEED,
    )
    cf = add_command(
        "item-cf", _run_item_cf, ["ratings", "requests", "output"], **cf_opts
    )
    add_command("model", _run_model, ["folder", "requests", "output"], **model_opts)
    hybrid = add_command(
        "hybrid",
        _run_hybrid,
        ["folder", "requests", "output"],
        alpha=blend.ALPHA,
        **model_opts,
        **cf_opts,
    )
    for command in (cf, hybrid):
        command.add_argument(
            "--on-no-overlap",
            choices=[item_cf.USER_MEAN, item_cf.SKIP],
            default=item_cf.USER_MEAN,
        )
        command.add_argument(
            "--clamp",
            action="store_true",
            help="keep collaborative predictions between 1 and 5",
        )
    add_command(
        "cross-validate",
        _run_cross_validate,
        ["folder", "output"],
        **model_opts,
        n_folds=5,
    )
    add_command("rmse", _run_rmse, ["predictions", "labels"])
    query = add_command("query", _run_query, ["data_dir", "output"])
    query.add_argument(
        "--interval",
        help='keep a streaming query running, with a batch every "1 minute", say',
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser
