"""The command line: one subcommand per job, each with an input and an output."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardlens.cluster import build_session, materialize_summary
from wardlens.errors import StudyError
from wardlens.models.risk_model import RiskModel
from wardlens.plans import ingest
from wardlens.plans.ablation import ABLATION, ablation_job
from wardlens.plans.cohort import cohort_job
from wardlens.plans.corrections import correction_effects
from wardlens.plans.description import description_job
from wardlens.plans.end_to_end import COMPARISON, STAGES, run_study
from wardlens.plans.evaluation import score_log_job
from wardlens.plans.export import export_job, feature_file_job
from wardlens.plans.feature_store import Delivery, FeatureStore
from wardlens.plans.features import feature_groups
from wardlens.plans.modelling import (
    METRICS,
    TREE_SEARCH,
    model_job,
    get_search_checkpoint,
    tree_search_job,
)
from wardlens.plans.scoring import risk_scoring_job
from wardlens.plans.study import FULL_SEARCHES, PRESETS, STAY, Study
from wardlens.plans.training_sets import training_sets_job
from wardlens.queries.catalogue import discover_queries
from wardlens.queries.saved_models import load_linear_model, load_tree_models
from wardlens.sources import schemas
from wardlens.sources.csv_files import write_report
from wardlens.sources.stages import write_stage
from wardlens.sources.tables import (
    SourceTables,
    read_feature_file,
    read_stream,
    read_table,
)
from wardlens.streaming import jobs as streams

log = logging.getLogger("wardlens")

Options = argparse.Namespace
STREAMS = ("cohort", "vitals", "labs", "scores", "monitoring", "feed")


def load(spark: SparkSession, options: Options) -> None:
    """Load the seven CSV exports into typed tables in OUTPUT/sources."""
    run = ingest.load_sources_job(spark, options.input, options.output)
    _show_summary(run.read_table(ingest.PROFILE))


def check(spark: SparkSession, options: Options) -> None:
    """Count unmatched keys, repeated labels and unusable times in the source tables."""
    report = materialize_summary(
        ingest.integrity_report(SourceTables.read(spark, options.input))
    )
    write_report(report, f"{options.output}/integrity.csv", ["check_name"])
    _show_summary(report)


def merge_feed(spark: SparkSession, options: Options) -> None:
    """Merge the table stay_feed into a stored copy of icustays."""
    batches = ingest.split_feed_batches(
        read_table(spark, options.input, schemas.STAY_FEED), options.batches
    )
    ingest.merge_feed_job(
        read_table(spark, options.input, schemas.ICUSTAYS), batches, options.output
    )


def cohort(spark: SparkSession, options: Options) -> None:
    """Select the cohort from the source tables."""
    cohort_job(spark, options.input, options.output, _build_study(options))


def study(spark: SparkSession, options: Options) -> None:
    """Run the whole study on the source tables, or one of its stages."""
    settings = _build_study(options), FULL_SEARCHES, options.stage
    run = run_study(
        spark, options.input, options.output, *settings, resume=not options.restart
    )
    if COMPARISON in run.schemas:
        _show_summary(run.read_table(COMPARISON))


def corrections(spark: SparkSession, options: Options) -> None:
    """Measure how each correction of the protocol changes the test metrics."""
    progress = get_search_checkpoint(spark, options.output, resume=not options.restart)
    effects = materialize_summary(
        correction_effects(SourceTables.read(spark, options.input), progress=progress)
    )
    write_report(effects, f"{options.output}/corrections.csv", ["model", "correction"])


def feature_file(spark: SparkSession, options: Options) -> None:
    """Turn the source tables into a CSV cohort and a CSV feature file."""
    feature_file_job(spark, options.input, options.output, _build_study(options))


def refresh(spark: SparkSession, options: Options) -> None:
    """Build the feature store in OUTPUT from the source tables, unless it is there, and apply one delivery."""
    store = FeatureStore(SourceTables.read(spark, options.input), options.output)
    store.load()
    if options.delivery:
        store.apply(Delivery.read(spark, options.delivery))


def ablation(spark: SparkSession, options: Options) -> None:
    """Measure what each group of a feature file's features adds to a logistic model."""
    _show_summary(
        ablation_job(
            read_feature_file(spark, options.input), feature_groups(), options.output
        ).read_table(ABLATION)
    )


def describe(spark: SparkSession, options: Options) -> None:
    """Compare survivors and deaths in a feature file."""
    description_job(spark, options.input, options.output)


def prepare(spark: SparkSession, options: Options) -> None:
    """Turn a feature file into train, validation and test sets."""
    training_sets_job(spark, options.input, options.output, _build_study(options))


def search(spark: SparkSession, options: Options) -> None:
    """Cross-validate all candidates of both tree models on the sets stored in OUTPUT."""
    searches = FULL_SEARCHES["forest"], FULL_SEARCHES["boosted"]
    run = tree_search_job(
        spark,
        options.output,
        searches,
        get_search_checkpoint(spark, options.output, not options.restart),
    )
    _show_summary(run.read_table(TREE_SEARCH).filter("is_best"))


def train(spark: SparkSession, options: Options) -> None:
    """Tune, save, evaluate and explain one model on the sets stored in OUTPUT."""
    run = model_job(
        spark, options.output, FULL_SEARCHES[options.model], resume=not options.restart
    )
    _show_summary(run.read_table(METRICS))


def score(spark: SparkSession, options: Options) -> None:
    """Score a feature file with a saved model."""
    scores = RiskModel.load(spark, options.model_dir).score(
        read_feature_file(spark, options.input), [STAY]
    )
    write_stage(scores, options.output, "scores")


def risk(spark: SparkSession, options: Options) -> None:
    """Score every ICU stay in unlabelled source tables with the models that were saved as tables."""
    models = load_linear_model(spark, options.models), load_tree_models(
        spark, options.models
    )
    risk_scoring_job(
        SourceTables.read(spark, options.input, labelled=False), *models, options.output
    )


def compare(spark: SparkSession, options: Options) -> None:
    """Compare the models in the table risk_scores: metrics, intervals, thresholds and calibration."""
    _show_summary(
        score_log_job(spark, options.input, options.output).read_table(COMPARISON)
    )


def export(spark: SparkSession, options: Options) -> None:
    """Write the tables of a stage that is stored in INPUT as CSV."""
    export_job(spark, options.input, options.output, options.stage)


def query(spark: SparkSession, options: Options) -> None:
    """Run one ready-made query on the tables in INPUT, and store its result under its name."""
    _show_summary(
        write_stage(
            discover_queries()[options.name](spark, options.input),
            options.output,
            options.name,
        )
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current from the files that land in a folder; INPUT holds the static tables."""

    def arriving(schema: schemas.TableSchema) -> DataFrame:
        return read_stream(spark, options.landing, schema, options.files_per_batch)

    def static(schema: schemas.TableSchema) -> DataFrame:
        return read_table(spark, options.input, schema)

    job, inputs = {
        "cohort": (
            streams.keep_cohort,
            lambda: (arriving(schemas.ICUSTAYS), static(schemas.LABEL_DEATH)),
        ),
        "vitals": (
            streams.keep_vital_summaries,
            lambda: (arriving(schemas.CHARTEVENTS), static(schemas.ICUSTAYS)),
        ),
        "labs": (
            streams.keep_lab_trends,
            lambda: (arriving(schemas.LABEVENTS), static(schemas.ICUSTAYS)),
        ),
        "scores": (
            streams.score_arrivals,
            lambda: (
                arriving(schemas.REGISTRY_STAYS),
                load_linear_model(spark, options.input),
            ),
        ),
        "monitoring": (
            streams.monitor_models,
            lambda: (arriving(schemas.RISK_SCORES),),
        ),
        "feed": (
            streams.follow_stay_feed,
            lambda: (arriving(schemas.STAY_FEED), static(schemas.ICUSTAYS)),
        ),
    }[options.table]
    job(*inputs(), options.output, interval=options.interval).query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands; each sets ``run`` to its function."""
    source, preset, restart = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    source.add_argument(
        "--input", required=True, help="folder of tables, or the feature file"
    )
    preset.add_argument(
        "--preset",
        choices=PRESETS,
        default="as_published",
        help="use corrected for a real analysis",
    )
    preset.add_argument(
        "--neighbour-recall",
        type=float,
        help="oversample with approximate neighbours, e.g. 0.9",
    )
    restart.add_argument(
        "--restart", action="store_true", help="redo finished work too"
    )

    parser = argparse.ArgumentParser(
        prog="wardlens", description="Cohort analytics and outcome prediction on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        command.add_argument("--output", required=True, help="folder for the results")
        command.set_defaults(run=run)
        return command

    add(load, source)
    add(check, source)
    add(merge_feed, source).add_argument(
        "--batches", type=int, default=1, help="commit in so many steps"
    )
    add(cohort, source, preset)
    whole = add(study, source, preset, restart)
    whole.add_argument("--stage", choices=STAGES, help="run only this stage, afresh")
    add(corrections, source, restart)
    add(feature_file, source, preset)
    add(refresh, source).add_argument(
        "--delivery", help="folder with new chartevents, labevents or stay_feed"
    )
    add(ablation, source)
    add(describe, source)
    add(prepare, source, preset)
    add(search, restart)
    add(train, restart).add_argument("model", choices=FULL_SEARCHES)
    add(score, source).add_argument(
        "--model-dir", required=True, help="such as <study output>/forest"
    )
    add(risk, source).add_argument(
        "--models", required=True, help="folder with linear_terms and ensemble_trees"
    )
    add(compare, source)
    add(export, source).add_argument("stage", choices=STAGES)
    one = add(query, source)
    queries = discover_queries()
    one.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    one.formatter_class = argparse.RawDescriptionHelpFormatter
    one.epilog = "\n".join(
        f"{name:30}{function.__doc__}" for name, function in queries.items()
    )
    live = add(stream, source)
    live.add_argument("table", choices=STREAMS)
    live.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    live.add_argument(
        "--interval", help="keep running with this trigger, e.g. '1 minute'"
    )
    live.add_argument("--files-per-batch", type=int)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except StudyError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_study(options: Options) -> Study:
    return replace(PRESETS[options.preset], neighbour_recall=options.neighbour_recall)


def _show_summary(summary: DataFrame) -> None:
    summary.show(100, truncate=False)
