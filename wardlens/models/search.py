"""Hyperparameter search with cross-validation."""

from __future__ import annotations

import itertools
import json
import logging
import math
import random
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardlens.cluster import run_concurrently, create_local_table, get_parallelism
from wardlens.errors import UnusableData
from wardlens.functions.values import SEED
from wardlens.models.folds import Folds
from wardlens.models.learners import Learner, Settings
from wardlens.operators.metrics import auc_metrics, threshold_counts
from wardlens.operators.relational import content_fingerprint
from wardlens.sources.stages import Progress

log = logging.getLogger(__name__)

Space = Mapping[str, Sequence[Any]]
FoldScores = Sequence[float | None]

CONCURRENT_FITS_SETTING = "spark.wardlens.concurrentFits"

_SCORES_SCHEMA = (
    "params string, fold int, score double, mean_score double, is_best boolean"
)


def build_param_grid(space: Space) -> tuple[Settings, ...]:
    """Return every parameter combination, with the last parameter varying fastest."""
    return tuple(
        dict(zip(space, values)) for values in itertools.product(*space.values())
    )


def sample_param_grid(
    space: Space, num_samples: int, seed: int = SEED
) -> tuple[Settings, ...]:
    """Sample ``num_samples`` combinations without replacement, or all of them if the grid is smaller."""
    combinations = build_param_grid(space)
    return tuple(
        random.Random(seed).sample(combinations, min(num_samples, len(combinations)))
    )


@dataclass(frozen=True)
class SearchResult:
    """The ``best`` parameters and each candidate's per-fold scores; ``failure`` records why a fallback was used."""

    best: Settings
    candidates: tuple[Settings, ...] = ()
    fold_scores: tuple[FoldScores, ...] = ()
    failure: str | None = None

    @property
    def mean_scores(self) -> list[float | None]:
        """Each candidate's mean score across folds."""
        return list(map(_mean_fold_score, self.fold_scores))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate and fold, with the parameters serialized as JSON."""
        rows = [
            (
                json.dumps(params),
                fold,
                score,
                _mean_fold_score(scores),
                params == self.best,
            )
            for params, scores in zip(self.candidates, self.fold_scores)
            for fold, score in enumerate(scores)
        ]
        return create_local_table(spark, _SCORES_SCHEMA, rows)


@dataclass(frozen=True)
class Search:
    """A hyperparameter search that ranks candidates by their mean ``metric`` across folds.

    ``metric`` is an output column of :func:`auc_metrics`. ``left_out`` lists requested options that the
    learner does not support. ``fallback``, if given, is used when the folds cannot rank the candidates.
    """

    learner: Learner
    candidates: tuple[Settings, ...]
    metric: str
    left_out: tuple[str, ...] = ()
    fallback: Settings | None = None

    def run(self, folds: Folds, checkpoints: Progress | None = None) -> SearchResult:
        """Cross-validate all candidates and select the best, breaking ties by candidate order.

        ``checkpoints`` stores each candidate's scores, keyed by a fingerprint of the fold data. An interrupted
        search resumes where it stopped, and scores from different data or parameters are never reused.
        """
        for option in self.left_out:
            log.info("%s: left out of the search: %s", self.learner.name, option)
        try:
            result = self._cross_validate(folds, checkpoints)
        except UnusableData as error:
            if self.fallback is None:
                raise
            log.warning(
                "%s: tuning failed (%s); using %s",
                self.learner.name,
                error,
                self.fallback,
            )
            return SearchResult(self.fallback, failure=str(error))
        log.info("%s: chose %s", self.learner.name, result.best)
        return result

    def _cross_validate(
        self, folds: Folds, checkpoints: Progress | None
    ) -> SearchResult:
        folds.require_both_classes()
        spark = folds.rows.sparkSession
        cross_validator = self.learner.cross_validator(folds)
        base_key = checkpoints and {
            "folds": content_fingerprint(folds.rows),
            "learner": repr(self.learner),
            "metric": self.metric,
        }

        def evaluate_batch(indices: Sequence[int]) -> list[tuple[int, FoldScores]]:
            batch = [self.candidates[index] for index in indices]
            score_cache: dict[int, FoldScores] = {}

            def compute_scores(start: int, end: int) -> list[FoldScores]:
                # On the first checkpoint miss, score all remaining candidates in the batch together.
                if start not in score_cache:
                    pending = batch[start:]
                    score_cache.update(
                        enumerate(
                            self._fold_scores(
                                cross_validator(pending), len(pending), folds.count
                            ),
                            start,
                        )
                    )
                return [score_cache[offset] for offset in range(start, end)]

            def load_or_compute(start: int, end: int) -> list[FoldScores]:
                step = partial(compute_scores, start, end)
                return (
                    checkpoints.step(base_key | {"candidates": batch[start:end]}, step)
                    if checkpoints
                    else step()
                )

            bounds = (
                (0, len(batch)) if self.learner.shares_scans else range(len(batch) + 1)
            )
            return list(
                zip(
                    indices,
                    (
                        scores
                        for span in itertools.pairwise(bounds)
                        for scores in load_or_compute(*span)
                    ),
                )
            )

        # Schedule the most expensive fits first to avoid stragglers.
        order = sorted(
            range(len(self.candidates)),
            key=lambda index: -self.learner.cost(self.candidates[index]),
        )
        families = sorted(
            self.learner.families(self.candidates),
            key=lambda family: order.index(family[0]),
        )
        batches = [order] if self.learner.shares_scans else families
        max_workers = math.ceil(self._concurrent_fits(spark) / folds.count)
        batch_results = run_concurrently(
            spark, [partial(evaluate_batch, batch) for batch in batches], max_workers
        )
        fold_scores = tuple(
            scores for _, scores in sorted(itertools.chain.from_iterable(batch_results))
        )
        means = list(map(_mean_fold_score, fold_scores))
        if None in means:
            raise UnusableData("No fold holds out rows of both classes.")
        for params, mean in zip(self.candidates, means):
            log.info(
                "%s: mean %s %.4f with %s", self.learner.name, self.metric, mean, params
            )
        return SearchResult(
            self.candidates[means.index(max(means))], self.candidates, fold_scores
        )

    def _concurrent_fits(self, spark: SparkSession) -> int:
        """Return the fit concurrency: by default up to two per core, since fits mostly wait on small jobs."""
        default = min(2 * get_parallelism(spark), self.learner.max_concurrent_fits)
        return int(spark.conf.get(CONCURRENT_FITS_SETTING, str(default)))

    def _fold_scores(
        self, held_out: DataFrame, num_candidates: int, folds: int
    ) -> list[FoldScores]:
        group_cols = ["candidate", "fold"]
        auc_rows = auc_metrics(
            threshold_counts(held_out, group_cols), group_cols
        ).collect()
        scores = {(row.candidate, row.fold): row[self.metric] for row in auc_rows}
        return [
            [scores.get((candidate, fold)) for fold in range(folds)]
            for candidate in range(num_candidates)
        ]


def _mean_fold_score(scores: FoldScores) -> float | None:
    """Average the non-null fold scores. A fold has a score only if it holds out rows of both classes."""
    valid_scores = [score for score in scores if score is not None]
    return statistics.fmean(valid_scores) if valid_scores else None
