"""A merge-on-read table with one row per key, whose upsert cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.relational import union_by_name
from wardlens.sources.stages import Run, Stage

_ROWS = "rows"

Merge = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A table stored as a few Parquet parts that ``merge`` reduces to one row per key, preserving the columns.

    Each upsert is committed atomically as a :class:`Stage` run. Assumes a single writer at a time, which caches
    the list of current parts between upserts. The writer's own compacted parts are deleted at the following
    compaction, giving readers time to finish. Parts from earlier writers are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Merge, max_parts: int = 16
    ):
        self.stage = Stage(spark, path)
        self.merge = merge
        self.max_parts = max_parts
        self._written: list[Run] = []
        self._own: dict[str, Run] = {}
        self._expiring: list[Run] = []

    def upsert(self, batch_df: DataFrame, batch_id: str | int) -> None:
        """Upsert a batch under ``batch_id``. The batch must have at most one row per key."""
        retained_parts, parts_to_compact = self._compaction(self._current_parts())

        def write_part(run: Run) -> None:
            run.write_table(
                _ROWS,
                self._merged(
                    [batch_df, *(part.read_table(_ROWS) for part in parts_to_compact)]
                ),
            )
            run.facts.update(
                batch=batch_id,
                earlier_parts=[part.folder.name for part in retained_parts],
            )

        new_part = self.stage.produce(write_part)
        self._written, self._own[new_part.path] = [*retained_parts, new_part], new_part
        if parts_to_compact:
            for expired_part in self._expiring:
                expired_part.folder.discard()
            self._expiring = [
                self._own.pop(part.path)
                for part in parts_to_compact
                if part.path in self._own
            ]

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key, applying ``key_filter`` before the parts are merged."""
        part_dfs = [
            part.read_table(_ROWS) for part in self._parts(self.stage.require())
        ]
        return (
            self.merge(key_filter(union_by_name(part_dfs)))
            if len(part_dfs) > 1
            else key_filter(part_dfs[0])
        )

    def batches(self) -> set[str | int]:
        """Return the IDs of committed batches whose parts have not been deleted yet."""
        return {run.facts["batch"] for run in self.stage.finished_runs()}

    def last_batch(self) -> str | int | None:
        """Return the ID of the last committed batch, or None if the table has not been written yet."""
        parts = self._current_parts()
        return parts[-1].facts["batch"] if parts else None

    def _current_parts(self) -> list[Run]:
        if self._written and self.stage.is_newest(self._written[-1]):
            return self._written
        latest_run = self.stage.latest()
        return self._parts(latest_run) if latest_run else []

    def _parts(self, latest_run: Run) -> list[Run]:
        return [*map(self.stage.run, latest_run.facts["earlier_parts"]), latest_run]

    def _merged(self, part_dfs: list[DataFrame]) -> DataFrame:
        return self.merge(union_by_name(part_dfs)) if len(part_dfs) > 1 else part_dfs[0]

    def _compaction(self, parts: list[Run]) -> tuple[list[Run], list[Run]]:
        """Split ``parts`` into those to retain and those to compact into the next part.

        An older part is rewritten only once the newer parts add up to its size, so most data is rarely rewritten.
        """
        if len(parts) < self.max_parts:
            return parts, []
        sizes = [part.folder.size() for part in parts]
        num_retained = len(parts) // 2
        while num_retained and sizes[num_retained - 1] <= sum(sizes[num_retained:]):
            num_retained -= 1
        return parts[:num_retained], parts[num_retained:]


def merge_by_latest_version(
    keys: Sequence[str], version_col: str, sticky: Sequence[str] = ()
) -> Merge:
    """Return a merge function that deduplicates by key, keeping the row with the highest ``version_col``.

    Precedence depends on version rather than arrival, so batches may arrive out of order and replays are idempotent.
    A ``sticky`` flag column is true if it was true in any version of the row.
    """

    def merge(df: DataFrame) -> DataFrame:
        payload_cols = [name for name in df.columns if name not in (*keys, *sticky)]
        # Wrap the version in a struct so that null sorts lowest; otherwise max_by would ignore the row.
        latest_row = F.max_by(F.struct(*payload_cols), F.struct(version_col)).alias(
            "newest"
        )
        merged_df = df.groupBy(*keys).agg(
            latest_row, *(F.max(name).alias(name) for name in sticky)
        )
        return merged_df.select(*keys, *sticky, "newest.*").select(*df.columns)

    return merge
