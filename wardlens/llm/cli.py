"""Run one corpus operator on a folder of tables, or train a text filter once and apply it to other corpora."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wardlens.cluster import build_session
from wardlens.errors import StudyError
from wardlens.llm import queries
from wardlens.llm.quality import QualityModel
from wardlens.llm.toxicity import ToxicityModel
from wardlens.sources.stages import Stage, write_stage

log = logging.getLogger("wardlens")

CLASSIFIERS = {"toxicity": ToxicityModel, "quality": QualityModel}
QUERIES = {
    function.__name__: function
    for function in (
        queries.simhash_groups,
        queries.deduplicated_lines,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.url_verdicts,
        queries.source_mix,
        queries.document_sketches,
        queries.packed_pieces,
        queries.embedding_duplicates,
        queries.paragraph_token_counts,
    )
}


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one operator with its production settings and write the result."""
    write_stage(
        QUERIES[options.name](spark, options.input), options.output, options.name
    )


def train_classifier(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train and save a classifier on all labelled documents, with no holdout set."""
    documents, labels = (
        queries.read(spark, options.input, table) for table in ("documents", "labels")
    )
    model = CLASSIFIERS[options.classifier].fit(documents, labels)
    stage = _model_stage(spark, options.output, options.classifier)
    stage.produce(
        lambda run: model.save(spark, run.table_path("model")), {"input": options.input}
    )


def filter_documents(spark: SparkSession, options: argparse.Namespace) -> None:
    """Filter documents with a saved classifier. The run's output folder can be used as input to another command."""
    training_run = _model_stage(spark, options.models, options.classifier).require()
    model = CLASSIFIERS[options.classifier].load(
        spark, training_run.table_path("model")
    )
    filtered_documents = model.keep_clean(
        queries.read(spark, options.input, "documents"), options.threshold
    )
    run_config = {
        "input": options.input,
        "model": training_run.path,
        "threshold": options.threshold,
    }
    stage = Stage(spark, options.output, f"{options.classifier}_filter")
    stage.produce(
        lambda run: run.write_table("documents", filtered_documents), run_config
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = argparse.ArgumentParser(prog="python -m wardlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of tables, such as documents.parquet"
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:25}{function.__doc__}" for name, function in QUERIES.items()
    )
    add_command("train", train_classifier).add_argument(
        "classifier", choices=CLASSIFIERS
    )
    filter_parser = add_command("filter", filter_documents)
    filter_parser.add_argument("classifier", choices=CLASSIFIERS)
    filter_parser.add_argument(
        "--models", required=True, help="the output folder of the train command"
    )
    filter_parser.add_argument(
        "--threshold",
        type=float,
        default=queries.DECISION_THRESHOLD,
        help="default: %(default)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(build_session("wardlens-corpus"), options)
    except StudyError as error:
        log.error("%s", error)
        return 1
    return 0


def _model_stage(spark: SparkSession, folder: str, classifier: str) -> Stage:
    return Stage(spark, folder, f"{classifier}_model")
