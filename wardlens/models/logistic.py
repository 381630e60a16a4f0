"""Fit multiple class-balanced, regularized logistic regressions with shared scans of the training data.

MLlib fits one model at a time and scans the data once per iteration, so a grid of twelve candidates on five
folds costs thousands of scans. Here one scan aggregates the loss, gradient and Hessian of every model, each
model takes a Newton step, and the whole grid converges in about ten scans. Task output size is quadratic in
the number of features and independent of the row count, so wide models are fitted in batches. Rows are
packed into matrices once, because converting them on every scan would cost far more than the aggregation.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import islice, starmap

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import get_parallelism
from wardlens.errors import UnusableData
from wardlens.functions.values import recode
from wardlens.functions.vectors import from_matrix, to_matrix
from wardlens.operators.sampling import balanced_weights

log = logging.getLogger(__name__)

PENALTIES = ("l1", "l2")
MAX_SCANS = 2000
TOLERANCE = 1e-9
MAX_TASK_BYTES = 32 << 20

_BLOCKS_SCHEMA = "rows bigint, x binary, y binary, weights binary"
_SUMS_SCHEMA = "model bigint, sums array<double>"
_STATES_SCHEMA = "model bigint, point array<double>, trial array<double>, objective double, step double, finished boolean"
# Up to these limits, partial sums are collected to the driver; above them, executors merge them and take the Newton steps.
_MAX_DIRECT_PARTITIONS = 8
_MAX_DIRECT_FEATURES = 64
# Above this many partitions, partial sums are aggregated in two stages.
_MAX_MERGED_PARTITIONS = 256
_MIN_STEP_SIZE = 1e-9


@dataclass(frozen=True)
class Problem:
    """An objective to minimize: the penalty plus ``c`` times the weighted log loss on one subset of the rows.

    ``l1`` is the sum of absolute coefficients and ``l2`` is half the sum of their squares. The intercept is not
    penalized.
    """

    c: float
    penalty: str
    subset: int = 0

    def __post_init__(self):
        if self.penalty not in PENALTIES or self.c <= 0:
            raise ValueError(
                f"Need a positive c and a penalty in {PENALTIES}, not {self.c} and {self.penalty!r}."
            )


@dataclass(frozen=True)
class Solution:
    """The fitted coefficients, intercept and final objective value for a :class:`Problem`."""

    coefficients: tuple[float, ...]
    intercept: float
    objective: float

    def to_json(self) -> str:
        """Serialize to JSON that round-trips losslessly through :meth:`from_json`."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Solution:
        """Deserialize the output of :meth:`to_json`."""
        fields = json.loads(text)
        return cls(
            tuple(fields["coefficients"]), fields["intercept"], fields["objective"]
        )


def fit_logistic(
    rows: DataFrame,
    problems: Sequence[Problem],
    subsets: Sequence[Column] = (),
    tolerance: float = TOLERANCE,
) -> list[Solution]:
    """Fit one model per problem on materialized rows with a 0/1 ``label`` and a ``features`` array.

    ``subsets`` are row predicates, such as each fold's training set; the default is a single subset of all
    rows. Class weights are balanced within each subset. Each scan handles as many problems as can fit their
    partial sums in :data:`MAX_TASK_BYTES`, and always at least one.
    """
    weighted_df, num_features = _with_weights(rows, subsets or [F.lit(True)])
    blocks = weighted_df.mapInArrow(_pack_blocks, _BLOCKS_SCHEMA).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        return _solve(
            blocks,
            problems,
            num_features,
            weighted_df.rdd.getNumPartitions(),
            tolerance,
        )
    finally:
        blocks.unpersist()


def _solve(
    blocks: DataFrame,
    problems: Sequence[Problem],
    num_features: int,
    partitions: int,
    tolerance: float,
) -> list[Solution]:
    states = dict.fromkeys(
        range(len(problems)),
        _SolverState(
            point=[0.0] * (num_features + 1), trial=[0.0] * (num_features + 1)
        ),
    )
    models_per_scan = max(MAX_TASK_BYTES // (8 * math.comb(num_features + 3, 2)), 1)
    for _ in range(MAX_SCANS * math.ceil(len(problems) / models_per_scan)):
        active_states = dict(
            islice(
                (
                    (model, state)
                    for model, state in states.items()
                    if not state.finished
                ),
                models_per_scan,
            )
        )
        if not active_states:
            break
        sums_df = _scan(blocks, problems, active_states, partitions)
        update_states = partial(
            _update_states, problems=problems, states=active_states, tolerance=tolerance
        )
        if (
            partitions <= _MAX_DIRECT_PARTITIONS
            and num_features <= _MAX_DIRECT_FEATURES
        ):
            next_states = pa.Table.from_batches(
                update_states(sums_df.toArrow().to_batches())
            )
        else:
            repartitioned_df = sums_df.repartition(
                min(len(active_states), get_parallelism(blocks.sparkSession)), "model"
            )
            next_states = repartitioned_df.mapInArrow(
                update_states, _STATES_SCHEMA
            ).toArrow()
        states |= {
            row.pop("model"): _SolverState(**row) for row in next_states.to_pylist()
        }
    else:
        log.warning("Logistic regression has not converged after %d scans.", MAX_SCANS)
    return [state.solution() for state in states.values()]


@dataclass(frozen=True)
class _SolverState:
    """A problem's best ``point`` so far and the ``trial`` point for the next scan. Both store the intercept last."""

    point: Sequence[float]
    trial: Sequence[float]
    objective: float = math.inf
    step: float = 1.0
    finished: bool = False

    def solution(self) -> Solution:
        if not math.isfinite(self.objective):
            raise UnusableData(
                "The log loss is not finite or has no Newton step; prepare the features before fitting."
            )
        *coefficients, intercept = (value + 0.0 for value in self.point)
        return Solution(tuple(coefficients), intercept, self.objective)


def _with_weights(rows: DataFrame, subsets: Sequence[Column]) -> tuple[DataFrame, int]:
    """Return the rows with one sample weight per subset (0 outside the subset), and the number of features."""
    subset_counts = F.array(*map(F.count_if, subsets)).alias("members")
    class_stats = (
        rows.groupBy("label")
        .agg(subset_counts, F.max(F.size("features")).alias("width"))
        .take(3)
    )
    weights = []
    for index, in_subset in enumerate(subsets):
        counts = {
            row.label: row.members[index] for row in class_stats if row.members[index]
        }
        if set(counts) != {0, 1}:
            raise UnusableData(
                f"Logistic regression needs the classes 0 and 1, but got the counts {counts}."
            )
        weights.append(
            F.when(in_subset, recode("label", balanced_weights(counts))).otherwise(0.0)
        )
    return (
        rows.select("label", "features", F.array(*weights).alias("weights")),
        class_stats[0].width,
    )


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch of weighted rows as one row of matrices, appending a column of ones for the intercept."""
    for batch in batches:
        x = np.column_stack([to_matrix(batch["features"]), np.ones(len(batch))])
        matrices = {
            "x": x,
            "y": batch["label"].to_numpy(),
            "weights": to_matrix(batch["weights"]),
        }
        packed = {
            name: [np.asarray(matrix, float).tobytes()]
            for name, matrix in matrices.items()
        }
        yield pa.record_batch({"rows": [len(batch)], **packed})


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_count, *matrices in zip(*batch.columns):
            x, y, weights = (
                np.frombuffer(matrix.as_buffer()).reshape(row_count.as_py(), -1)
                for matrix in matrices
            )
            yield x, y.ravel(), weights


def _scan(
    blocks: DataFrame,
    problems: Sequence[Problem],
    states: Mapping[int, _SolverState],
    partitions: int,
) -> DataFrame:
    """Scan the data once and return partial aggregates of :func:`_loss_sums` at each model's trial point."""
    trials = {
        model: (problems[model].subset, np.array(state.trial))
        for model, state in states.items()
    }

    def aggregate_block(
        x: np.ndarray, y: np.ndarray, weights: np.ndarray
    ) -> pa.RecordBatch:
        subset_data = [
            (x[weight > 0], y[weight > 0], weight[weight > 0]) for weight in weights.T
        ]
        sums = np.stack(
            [
                _loss_sums(*subset_data[subset], point)
                for subset, point in trials.values()
            ]
        )
        return pa.record_batch({"model": list(trials), "sums": from_matrix(sums)})

    partial_sums_df = blocks.mapInArrow(
        lambda batches: _sum_by_model(
            starmap(aggregate_block, _unpack_blocks(batches))
        ),
        _SUMS_SCHEMA,
    )
    if partitions <= _MAX_MERGED_PARTITIONS:
        return partial_sums_df
    num_buckets = math.isqrt(partitions)
    salted_df = partial_sums_df.withColumn(
        "lane", F.spark_partition_id() % num_buckets
    ).repartition(num_buckets, "lane", "model")
    return salted_df.mapInArrow(_sum_by_model, _SUMS_SCHEMA)


def _loss_sums(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the weighted log loss at ``point``, its gradient and its Hessian's upper triangle as one flat array."""
    log_odds = x @ point
    softplus = np.logaddexp(0, log_odds)
    scaled_x = x * np.sqrt(weight * np.exp(log_odds - 2 * softplus))[:, None]
    gradient = (weight * (np.exp(log_odds - softplus) - y)) @ x
    hessian_upper = (scaled_x.T @ scaled_x)[_upper_triangle(len(point))]
    return np.concatenate(
        [[weight @ (softplus - y * log_odds)], gradient, hessian_upper]
    )


def _upper_triangle(size: int) -> np.ndarray:
    return np.tri(size, dtype=bool).T


def _sum_by_model(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for model, sums in zip(batch["model"].to_pylist(), to_matrix(batch["sums"])):
            totals[model] = totals.get(model, 0) + sums
    if totals:
        models = sorted(totals)
        yield pa.record_batch(
            {
                "model": models,
                "sums": from_matrix(np.stack([totals[model] for model in models])),
            }
        )


def _update_states(
    batches: Iterable[pa.RecordBatch],
    problems: Sequence[Problem],
    states: Mapping[int, _SolverState],
    tolerance: float,
) -> Iterator[pa.RecordBatch]:
    """Merge the partial sums and yield the next solver state for each model in ``batches``."""
    for totals in _sum_by_model(batches):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "model": model,
                    **vars(
                        _newton_step(problems[model], states[model], sums, tolerance)
                    ),
                }
                for model, sums in zip(
                    totals["model"].to_pylist(), to_matrix(totals["sums"])
                )
            ]
        )


def _newton_step(
    problem: Problem, state: _SolverState, sums: np.ndarray, tolerance: float
) -> _SolverState:
    """Accept the trial point and compute the next one if the objective improved; otherwise halve the step size."""
    point = np.array(state.trial)
    size = len(state.trial)
    penalty_mask = np.append(np.ones(size - 1), 0.0)

    def compute_penalty(x: np.ndarray) -> float:
        return penalty_mask @ (np.abs(x) if problem.penalty == "l1" else x * x / 2)

    (loss,), gradient, hessian_upper = np.split(problem.c * sums, [1, 1 + size])
    objective = loss + compute_penalty(point)
    if not objective < state.objective:
        step = state.step / 2
        return replace(
            state,
            trial=(point + state.point) / 2,
            step=step,
            finished=step < _MIN_STEP_SIZE,
        )

    hessian = np.zeros((size, size))
    hessian[_upper_triangle(size)] = hessian.T[_upper_triangle(size)] = hessian_upper
    # A small damping term keeps constant and duplicate features from making the Hessian singular.
    hessian += 1e-10 * hessian.diagonal().mean() * np.eye(size)
    rhs = hessian @ point - gradient
    try:
        if problem.penalty == "l2":
            trial = np.linalg.solve(hessian + np.diag(penalty_mask), rhs)
        else:
            trial = _lasso(hessian, rhs, penalty_mask, point)
    except np.linalg.LinAlgError:
        # This may run on an executor, so report the failure as a NaN objective instead of raising.
        return _SolverState(point, point, math.nan, finished=True)
    delta = trial - point
    predicted_objective = (
        loss + gradient @ delta + delta @ hessian @ delta / 2 + compute_penalty(trial)
    )
    if objective - predicted_objective <= tolerance * objective:
        return _SolverState(trial, trial, predicted_objective, finished=True)
    return _SolverState(point, trial, objective)


def _lasso(
    hessian: np.ndarray, rhs: np.ndarray, penalty_mask: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimize ``x'Hx / 2 - rhs'x + penalty_mask'|x|``.

    Coordinate descent determines the signs, then a linear solve updates the whole active set at once.
    Coordinate descent alone converges very slowly for nearly collinear features.
    """
    x = start.copy()
    tolerance = 1e-10 * (1 + np.abs(rhs).max())
    for _ in range(10 * len(x)):
        residual = rhs - hessian @ x
        kkt_violation = np.where(
            x == 0,
            np.abs(residual) - penalty_mask,
            np.abs(residual - penalty_mask * np.sign(x)),
        )
        if kkt_violation.max() <= tolerance:
            break
        for j in np.flatnonzero(kkt_violation > tolerance):
            partial_residual = rhs[j] - hessian[j] @ x + hessian[j, j] * x[j]
            x[j] = (
                np.sign(partial_residual)
                * max(abs(partial_residual) - penalty_mask[j], 0)
                / hessian[j, j]
            )
        while True:
            active_set = np.flatnonzero((x != 0) | (penalty_mask == 0))
            target = np.zeros_like(x)
            target[active_set] = np.linalg.solve(
                hessian[np.ix_(active_set, active_set)],
                (rhs - penalty_mask * np.sign(x))[active_set],
            )
            sign_flips = np.flatnonzero(penalty_mask * target * x < 0)
            if not len(sign_flips):
                x = target
                break
            # Step only as far as the first zero crossing, and drop that coordinate from the active set.
            step_sizes = x[sign_flips] / (x - target)[sign_flips]
            x += step_sizes.min() * (target - x)
            x[sign_flips[step_sizes.argmin()]] = 0
    return x
