"""Versioned job outputs with atomic commits.

Each run of a stage writes to its own numbered directory and commits by writing a manifest. Readers use
the latest run that has a manifest. A rerun therefore supersedes the previous result, partial output is
never read, and earlier output does not need to be deleted first.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.errors import MissingInput
from wardlens.functions.values import quoted
from wardlens.sources.csv_files import write_report
from wardlens.sources.files import Location

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
_RUN_PREFIX = "run-"


@dataclass
class Run:
    """The output of one run: Parquet tables, CSV reports and metadata (``facts``) stored in the manifest."""

    folder: Location
    recipe: dict[str, Any] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)

    @property
    def path(self) -> str:
        """The run's output directory."""
        return self.folder.path

    def table_path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.path}/{name}.parquet"

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write a Parquet table and read it back. ``compression`` defaults to the session's codec."""
        df.write.partitionBy(*partition_by).parquet(
            self.table_path(name), compression=compression
        )
        self.schemas[name] = df.schema.jsonValue()
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        """Read a table with the types and column order it was written with."""
        if (
            name not in self.schemas
            or not Location(self.folder.spark, self.table_path(name)).exists()
        ):
            raise MissingInput(f"{self.path} holds no table {name!r}.")
        schema = StructType.fromJson(self.schemas[name])
        df = self.folder.spark.read.schema(schema).parquet(self.table_path(name))
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def write_report(
        self, name: str, df: DataFrame, order_by: Sequence[str] = (), **options
    ) -> None:
        """Write a summary table as the single file ``<name>.csv``."""
        write_report(df, f"{self.path}/{name}.csv", order_by, **options)


class Stage:
    """The directory that contains all runs of one job."""

    def __init__(self, spark: SparkSession, *path_parts: str):
        self.folder = Location(
            spark, "/".join(str(part).rstrip("/") for part in path_parts)
        )

    def run(self, name: str) -> Run:
        """Load a finished run by its directory name."""
        run_dir = self.folder / name
        return Run(run_dir, **json.loads((run_dir / MANIFEST).read_text()))

    def finished_runs(self) -> Iterator[Run]:
        """Yield all finished runs, newest first."""
        for name in reversed(self.folder.names(_RUN_PREFIX)):
            if (self.folder / f"{name}/{MANIFEST}").exists():
                yield self.run(name)

    def latest(self) -> Run | None:
        """Return the latest finished run, if any."""
        return next(self.finished_runs(), None)

    def is_newest(self, run: Run) -> bool:
        """Return whether ``run`` is the most recently started run."""
        return self.folder.names(_RUN_PREFIX)[-1:] == [run.folder.name]

    def require(self, **recipe: Any) -> Run:
        """Return the latest finished run, raising ``MissingInput`` if it is missing or does not match ``recipe``."""
        run = self.latest()
        if run is None:
            raise MissingInput(
                f"Stage {self.folder.name!r} has no finished output in {self.folder}; run it first."
            )
        if any(run.recipe.get(name) != value for name, value in recipe.items()):
            raise MissingInput(
                f"Stage {self.folder.name!r} was made from older input than {recipe}; run it again."
            )
        return run

    def produce(
        self,
        build: Callable[[Run], object],
        recipe: Mapping[str, Any] | None = None,
        resume: bool = False,
    ) -> Run:
        """Create a new run, call ``build`` to write its output, and commit it on success.

        ``recipe`` identifies the inputs and settings that the output depends on. With ``resume``, the latest
        finished run is reused instead if its recipe matches.
        """
        recipe = json.loads(json.dumps(recipe or {}))
        latest_run = self.latest() if resume else None
        if latest_run is not None and latest_run.recipe == recipe:
            log.info("Keeping the finished output in %s", latest_run.path)
            return latest_run
        run_number = (
            max(
                (int(name.split("-")[1]) for name in self.folder.names(_RUN_PREFIX)),
                default=0,
            )
            + 1
        )
        run = Run(
            self.folder / f"{_RUN_PREFIX}{run_number:08d}-{uuid.uuid4().hex[:8]}",
            recipe,
        )
        build(run)
        manifest = {"recipe": run.recipe, "facts": run.facts, "schemas": run.schemas}
        (run.folder / MANIFEST).write_text(json.dumps(manifest))
        log.info("Wrote %s", run.path)
        return run


@dataclass(frozen=True)
class Progress:
    """Checkpoints for the small per-step results of a long job, so an interruption loses only the steps in progress."""

    folder: Location
    resume: bool = True

    def step(self, recipe: Mapping[str, Any], compute: Callable[[], Any]) -> Any:
        """Return the checkpointed result for ``recipe``, or call ``compute``, whose result must be JSON-serializable."""
        recipe_hash = hashlib.sha256(
            json.dumps(recipe, sort_keys=True).encode()
        ).hexdigest()[:16]
        stage = Stage(self.folder.spark, self.folder.path, recipe_hash)
        return stage.produce(
            lambda run: run.facts.update(result=compute()), recipe, self.resume
        ).facts["result"]


def write_stage(
    df: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a stage that consists of one table of the same name, and read that table back."""
    stage = Stage(df.sparkSession, out_dir, name)
    return stage.produce(
        lambda run: run.write_table(name, df, partition_by)
    ).read_table(name)


def read_stage(
    spark: SparkSession, out_dir: str, stage_name: str, table_name: str | None = None
) -> DataFrame:
    """Read a table from a stage's latest finished run. ``table_name`` defaults to the stage name."""
    return (
        Stage(spark, out_dir, stage_name).require().read_table(table_name or stage_name)
    )
