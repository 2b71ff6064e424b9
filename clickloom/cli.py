"""Run the click-log jobs from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.baselines import BASELINES
from clickloom.jobs.click_files import ClickFiles
from clickloom.jobs.delivery_evaluation import evaluate_delivery
from clickloom.jobs.full_scoring import FullScoringJob
from clickloom.jobs.saved_model import score_with_saved_model
from clickloom.ml.settings import FULL_MODEL
from clickloom.plans.feature_sets import FEATURE_SETS
from clickloom.plans.splits import RowRange
from clickloom.runtime.session import get_spark_session
from clickloom.sources.deliveries import ingest
from clickloom.streaming.click_features import FEATURE_STREAMS
from clickloom.streaming.ingest import ClickIngest, watch_files
from clickloom.streaming.job import StreamJob, watch_table

LINE_ENDS = {"lf": "\n", "crlf": "\r\n"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, add_arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_arguments(subparser)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    options.run(get_spark_session(f"clickloom {options.command}"), options)


def _add_score_arguments(parser: argparse.ArgumentParser) -> None:
    _add_matrix_arguments(parser)
    parser.add_argument(
        "--output", required=True, help="folder for the scores, models and report"
    )
    parser.add_argument(
        "--valid-rows", type=int, help="size of the holdout (default: about 11%%)"
    )
    parser.add_argument("--feature-set", choices=FEATURE_SETS, default="active")
    parser.add_argument(
        "--rounds", type=int, default=FULL_MODEL.rounds, help="most trees to try"
    )
    parser.add_argument(
        "--progress", help="folder in which to save rounds for a restart"
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build features, fit the install model, and score the test clicks."""
    FullScoringJob(
        clicks=_build_click_files(options, options.valid_rows),
        output_dir=options.output,
        feature_set=FEATURE_SETS[options.feature_set],
        settings=FULL_MODEL.with_rounds(options.rounds),
        progress_dir=options.progress,
        single_file=options.single_file,
    ).run(spark)


def _add_predict_arguments(parser: argparse.ArgumentParser) -> None:
    _add_matrix_arguments(parser)
    parser.add_argument(
        "--model", required=True, help="a model folder that 'score' wrote"
    )
    parser.add_argument("--output", required=True, help="new path for the scores")


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the test clicks with a saved model."""
    score_with_saved_model(
        spark,
        _build_click_files(options),
        options.model,
        options.output,
        options.single_file,
    )


def _add_evaluate_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("folder", help="folder of the delivered, labelled files")
    parser.add_argument(
        "--model", required=True, help="a model folder that 'score' wrote"
    )
    parser.add_argument(
        "--history", required=True, help="Parquet table of the earlier labelled clicks"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the scores and the bad lines"
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate a saved model on newly delivered click files."""
    history_df = spark.read.parquet(options.history)
    scores_df = evaluate_delivery(
        options.model, history_df, options.folder, options.output
    )
    scores_df.select("file_name", "file_auc", "delivery_auc").distinct().orderBy(
        "file_auc"
    ).show(truncate=False)


def _add_baseline_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("kind", choices=BASELINES)
    _add_click_file_arguments(parser)
    parser.add_argument(
        "--template", required=True, help="CSV with the click ids to fill in"
    )
    parser.add_argument(
        "--output", required=True, help="new path for the filled template"
    )
    parser.add_argument(
        "--rounds", type=int, help="trees to fit (default: 2000 or 1000)"
    )


def _baseline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit a baseline model on the raw ids and click hour, and fill in a score template."""
    baseline = BASELINES[options.kind]
    if options.rounds is not None:
        baseline = baseline.with_rounds(options.rounds)
    baseline.run(
        spark,
        options.train,
        options.test,
        options.template,
        options.output,
        options.single_file,
    )


def _add_ingest_arguments(parser: argparse.ArgumentParser) -> None:
    _add_delivery_arguments(parser)
    parser.add_argument("--table", required=True, help="new path for the typed clicks")
    parser.add_argument(
        "--quarantine", required=True, help="new path for the bad lines"
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a directory of delivered CSV files and quarantine malformed records."""
    ingest(
        spark,
        options.folder,
        options.table,
        options.quarantine,
        LINE_ENDS[options.line_end],
    )


def _add_watch_arguments(parser: argparse.ArgumentParser) -> None:
    _add_delivery_arguments(parser)
    _add_trigger_arguments(parser)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally ingest newly delivered CSV files."""
    lines_df = watch_files(spark, options.folder, LINE_ENDS[options.line_end])
    _run_stream(ClickIngest(spark, options.root), lines_df, options)


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("features", choices=FEATURE_STREAMS)
    parser.add_argument(
        "folder", help="folder in which Parquet files of labelled clicks land"
    )
    _add_trigger_arguments(parser)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update streaming features with newly arrived clicks."""
    job = FEATURE_STREAMS[options.features](spark, options.root)
    _run_stream(job, watch_table(spark, options.folder, "train_clicks"), options)


def _add_analyse_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "analysis", type=_resolve_analysis, help="as in reports.hourly_traffic"
    )
    parser.add_argument("data_dir", help="folder of the Parquet tables")
    parser.add_argument(
        "--output", help="new path for the result (default: show its first rows)"
    )
    parser.add_argument(
        "--rounds", type=int, help="most trees to fit, for an analysis that fits any"
    )


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the analyses in clickloom.queries."""
    round_params = {"rounds", "round_limit"} & set(
        inspect.signature(options.analysis).parameters
    )
    if options.rounds is not None and not round_params:
        raise SystemExit("this analysis takes no number of rounds")
    kwargs = (
        {} if options.rounds is None else dict.fromkeys(round_params, options.rounds)
    )
    result_df = options.analysis(spark, options.data_dir, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _resolve_analysis(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"clickloom.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"clickloom.queries has no {name}") from None


def _add_click_file_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--train", required=True, help="CSV file or folder of labelled clicks"
    )
    parser.add_argument(
        "--test", required=True, help="CSV file or folder of clicks to score"
    )
    parser.add_argument(
        "--single-file", action="store_true", help="write scores as one file"
    )


def _add_matrix_arguments(parser: argparse.ArgumentParser) -> None:
    _add_click_file_arguments(parser)
    parser.add_argument("--features", required=True, help="folder of the feature store")
    parser.add_argument(
        "--skip", type=int, default=0, help="labelled rows to leave out at the start"
    )
    parser.add_argument(
        "--take", type=int, help="labelled rows to use (default: all the rest)"
    )
    parser.add_argument(
        "--test-rows", type=int, help="score only the first so many clicks"
    )
    parser.add_argument(
        "--aggregates", choices=["all", "range"], default="all", help="rows they see"
    )


def _build_click_files(
    options: argparse.Namespace, valid_rows: int | None = None
) -> ClickFiles:
    return ClickFiles(
        train_path=options.train,
        test_path=options.test,
        feature_dir=options.features,
        row_range=RowRange(options.skip, options.take),
        aggregates=options.aggregates,
        valid_rows=valid_rows,
        test_rows=options.test_rows,
    )


def _add_trigger_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="folder for the tables and the checkpoint"
    )
    parser.add_argument(
        "--every", help="keep running, and look this often, as in '1 minute'"
    )


def _run_stream(
    job: StreamJob, stream_df: DataFrame, options: argparse.Namespace
) -> None:
    if options.every:
        job.follow(stream_df, options.every)
    else:
        job.catch_up(stream_df)


def _add_delivery_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("folder", help="folder of the delivered files")
    parser.add_argument("--line-end", choices=LINE_ENDS, default="lf")


COMMANDS = {
    "score": (_score, _add_score_arguments),
    "predict": (_predict, _add_predict_arguments),
    "evaluate": (_evaluate, _add_evaluate_arguments),
    "baseline": (_baseline, _add_baseline_arguments),
    "ingest": (_ingest, _add_ingest_arguments),
    "watch": (_watch, _add_watch_arguments),
    "stream": (_stream, _add_stream_arguments),
    "analyse": (_analyse, _add_analyse_arguments),
}
