"""Command-line interface: ``python -m earshot <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.als import AlsSettings
from earshot.operators.knn import NUM_RECOMMENDATIONS, NUM_NEIGHBORS
from earshot.operators.pruning import MIN_CORE_DEGREE
from earshot.plans.answering import Recommenders, train_recommenders
from earshot.plans.ingest import prepare_ratings_job
from earshot.plans.lists import ListenerLists, publish_user_recommendations
from earshot.plans.pruning import prune_ratings_job
from earshot.plans.recommend import (
    als_recommend_job,
    knn_recommend_job,
    recommend_from_play_log,
)
from earshot.queries import (
    evaluation,
    factors,
    insights,
    neighbors,
    preparation,
    ratings,
    streams,
)
from earshot.queries.inputs import load_current_model
from earshot.runtime import create_small_dataframe
from earshot.session import build_session
from earshot.sources.datasets import read_table
from earshot.sources.ratings_file import read_ratings
from earshot.sources.versions import publish, read_published

Query = Callable[[SparkSession, str], DataFrame]


def get_available_queries() -> dict[str, Query]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            ratings,
            neighbors,
            factors,
            evaluation,
            insights,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    report = prepare_ratings_job(spark, args.logs, args.output)
    print(f"Wrote {report.n_rows} ratings to {report.ratings_folder}")


def _prune(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_preview(prune_ratings_job(spark, args.ratings, args.output, args.minimum))


def _knn(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_preview(
        knn_recommend_job(spark, args.ratings, args.output, args.user, args.neighbors)
    )
    _show_errors(read_published(spark, f"{args.output}/holdout_error"))


def _als(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = AlsSettings(args.rank, args.iterations, args.reg)
    _show_preview(
        als_recommend_job(spark, args.ratings, args.output, args.user, settings)
    )
    _show_errors(read_published(spark, f"{args.output}/training_error"))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    models = train_recommenders(
        read_ratings(spark, args.ratings), args.output, "line_no"
    )
    _show_errors(models.holdout_errors(), models.training_errors())


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    models = Recommenders.load(spark, args.models)
    updates = spark.read.parquet(args.updates) if args.updates else None
    recommendations = models.answer(args.users, updates).orderBy(
        "user_id", "model", "rank"
    )
    recommendations.show((NUM_RECOMMENDATIONS + 1) * len(args.users), truncate=60)
    _show_errors(models.holdout_errors(), models.training_errors())


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    pairs = [(args.user, track) for track in args.tracks]
    pairs_df = create_small_dataframe(spark, pairs, "user_id bigint, track_id bigint")
    Recommenders.load(spark, args.models).predict(pairs_df).orderBy("track_id").show(
        len(pairs)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    ratings_df, requests_df = (
        read_table(spark, args.tables, name) for name in ("ratings", "rec_requests")
    )
    model = load_current_model(spark, args.tables)
    _show_preview(
        publish_user_recommendations(ratings_df, requests_df, model, args.output).read()
    )


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_preview(ListenerLists.load(spark, args.lists).of(args.user).orderBy("rank"))


def _recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_preview(recommend_from_play_log(spark, args.logs, args.output, args.method))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = get_available_queries()[args.name](spark, args.data)
    _show_preview(publish(result, args.output) if args.output else result)


def _show_preview(result: DataFrame) -> None:
    result.show(truncate=60)


def _show_errors(*reports: DataFrame) -> None:
    for report in reports:
        report.orderBy(report.columns[0]).show(report.count())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="earshot", description="Music recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, handler: Callable, source: str, summary: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        command.add_argument(
            source, help=f"a file, folder or pattern that holds the {source}"
        )
        command.add_argument("output", help="the folder to publish results under")
        return command

    add_job("prepare", _prepare, "logs", "turn play logs into a ratings file")

    prune = add_job("prune", _prune, "ratings", "cut ratings to their dense core")
    prune.add_argument(
        "--minimum", type=int, default=MIN_CORE_DEGREE, help="ratings that all need"
    )

    knn = add_job(
        "knn", _knn, "ratings", "recommend five tracks from nearest neighbours"
    )
    knn.add_argument("--user", type=int, help="recommend for this listener only")
    knn.add_argument(
        "--neighbors", type=int, default=NUM_NEIGHBORS, help="neighbourhood size"
    )

    als = add_job(
        "als", _als, "ratings", "recommend the best track from a factor model"
    )
    als.add_argument("--user", type=int, help="recommend for this listener only")
    als.add_argument(
        "--rank", type=int, default=AlsSettings.rank, help="number of factors"
    )
    als.add_argument("--iterations", type=int, default=AlsSettings.iterations)
    als.add_argument(
        "--reg", type=float, default=AlsSettings.reg, help="regularisation strength"
    )

    add_job("train", _train, "ratings", "train and store both recommenders")

    answer = subparsers.add_parser(
        "answer", help="answer listeners from the stored recommenders"
    )
    answer.set_defaults(run=_answer)
    answer.add_argument("models", help="the folder that the train command wrote")
    answer.add_argument("users", type=int, nargs="+", help="the ids of the listeners")
    answer.add_argument(
        "--updates", help="a Parquet table of the rating updates since training"
    )

    predict = subparsers.add_parser(
        "predict", help="predict ratings with the stored recommenders"
    )
    predict.set_defaults(run=_predict)
    predict.add_argument("models", help="the folder that the train command wrote")
    predict.add_argument("user", type=int, help="the id of the listener")
    predict.add_argument("tracks", type=int, nargs="+", help="the ids of the tracks")

    add_job("publish", _publish, "tables", "store five new tracks for every listener")

    lookup = subparsers.add_parser("lookup", help="show one listener's published list")
    lookup.set_defaults(run=_lookup)
    lookup.add_argument("lists", help="the folder that the publish command wrote")
    lookup.add_argument("user", type=int, help="the id of the listener")

    recommend = add_job(
        "recommend", _recommend, "logs", "prepare ratings, then recommend from them"
    )
    recommend.add_argument("--method", choices=["knn", "als"], default="knn")

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.set_defaults(run=_query)
    query.add_argument("name", choices=get_available_queries(), metavar="name")
    query.add_argument("data", help="the folder that holds the tables")
    query.add_argument("--output", help="also publish the result here")

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_available_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    args.run(build_session(f"earshot {args.command}"), args)
