"""Binary classification metrics, computed per group from a DataFrame of predictions.

The input has the group columns, a 0/1 ``label``, a finite ``score`` and, for fixed-threshold metrics,
a 0/1 ``predicted``. MLlib's evaluators are not used because they evaluate one model at a time, bin the
curve by default, and use a different starting point for the precision-recall curve.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.values import clip, is_finite, safe_divide
from wardlens.operators.quantiles import sketch_quantiles
from wardlens.operators.running import estimate_range_bounds, running_totals

# Each cell of the confusion matrix as (label, predicted).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def filter_valid_scores(df: DataFrame, label: str, score: str) -> DataFrame:
    """Keep rows with a 0/1 label and a finite score, copying those columns to ``label`` and ``score``."""
    valid_df = df.filter(F.col(label).isin(0, 1) & is_finite(score))
    return valid_df.withColumns({"label": F.col(label), "score": F.col(score)})


def confusion(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix counts per group. Also supports streaming DataFrames."""
    return predictions.groupBy(*groups).agg(
        *(_count_confusion_cell(name).alias(name) for name in CONFUSION_CELLS)
    )


def precision_recall_f1(
    tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn"
) -> dict[str, Column]:
    """Build precision, recall and F1 expressions from :func:`confusion` counts; a zero denominator gives 0."""
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def threshold_metrics(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the :func:`confusion` counts with ``n``, ``accuracy`` and positive-class precision, recall and F1."""
    return _with_classification_metrics(confusion(predictions, groups))


def classification_report(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return four rows per group: metrics and support for each class, then the macro and weighted averages."""
    neg_metrics = precision_recall_f1("tn", "fn", "fp")
    pos_metrics = precision_recall_f1()
    negatives = F.col("tn") + F.col("fp")
    positives = F.col("tp") + F.col("fn")
    total = negatives + positives
    aliases = {"precision": "precision_value", "recall": "recall_value", "f1": "f1"}

    def build_row(
        label: str, weight_0: Column | float, weight_1: Column | float, support: Column
    ) -> Column:
        means = (
            (neg_metrics[name] * weight_0 + pos_metrics[name] * weight_1).alias(alias)
            for name, alias in aliases.items()
        )
        return F.struct(F.lit(label).alias("label"), *means, support.alias("support"))

    report_rows = F.array(
        build_row("0", 1.0, 0.0, negatives),
        build_row("1", 0.0, 1.0, positives),
        build_row("macro avg", 0.5, 0.5, total),
        build_row(
            "weighted avg",
            safe_divide(negatives, total),
            safe_divide(positives, total),
            total,
        ),
    )
    return confusion(predictions, groups).select(*groups, F.inline(report_rows))


def threshold_counts(
    predictions: DataFrame, groups: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute cumulative counts per distinct score, the input to all exact curves and AUC metrics.

    ``positives`` and ``negatives`` count rows scoring exactly ``threshold``; ``tp`` and ``fp`` count rows at or
    above it, out of ``tp_total`` and ``fp_total``. ``point_no`` starts at 1 for the highest score.
    ``extra_aggs`` are additional aggregates over the rows with each score.
    """
    score_counts = predictions.groupBy(
        *groups, (F.col("score") + 0.0).alias("threshold")
    ).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        *extra_aggs,
    )
    increments = {
        "tp": F.col("positives"),
        "fp": F.col("negatives"),
        "point_no": F.lit(1),
    }
    return running_totals(
        score_counts,
        groups,
        "threshold",
        increments,
        estimate_range_bounds(predictions, "score"),
    )


def roc_curve(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve from :func:`threshold_counts`, starting at (0, 0); a missing class has null rates."""
    rates = F.try_divide("fp", "fp_total").alias("fpr"), F.try_divide(
        "tp", "tp_total"
    ).alias("tpr")
    return _with_origin(counts, groups).select(
        *groups, "point_no", "threshold", "tp", "fp", *rates
    )


def precision_recall_curve(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the full precision-recall curve from :func:`threshold_counts`, starting at recall 0, precision 1."""
    recall = F.when(F.col("point_no") == 0, 0.0).otherwise(
        F.try_divide("tp", "tp_total")
    )
    precision = _precision(F.col("tp"), F.col("fp"))
    return _with_origin(counts, groups).select(
        *groups,
        "point_no",
        "threshold",
        recall.alias("recall_value"),
        precision.alias("precision_value"),
    )


def auc_metrics(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute class counts and exact ROC AUC, PR AUC and average precision from :func:`threshold_counts`.

    The three metrics are null unless both classes are present. ``auc_pr`` uses the trapezoidal rule and
    ``average_precision`` a step function. The previous point is derived by subtracting a row's own counts
    from its cumulative counts, so no lag window is needed.
    """
    return counts.groupBy(*groups).agg(*_auc_aggregates())


def evaluate(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute :func:`auc_metrics` and :func:`threshold_metrics` from a single aggregation of the scores."""
    counts = threshold_counts(
        predictions,
        groups,
        *(
            _count_confusion_cell(name).alias(f"tied_{name}")
            for name in CONFUSION_CELLS
        ),
    )
    confusion_aggs = (F.sum(f"tied_{name}").alias(name) for name in CONFUSION_CELLS)
    return _with_classification_metrics(
        counts.groupBy(*groups).agg(*_auc_aggregates(), *confusion_aggs)
    )


def roc_auc_intervals(
    counts: DataFrame, groups: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute ROC AUC with its ``standard_error`` and a confidence interval from ``low`` to ``high``.

    The variance follows DeLong et al. (Biometrics, 1988). It needs each row's placement value, the fraction of
    the other class it is ranked correctly against, which :func:`threshold_counts` provides without a pairwise
    join. The variance is null unless both classes have at least two rows.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    pos_placement = 1 - F.try_divide(F.col("fp") - negatives / 2, F.col("fp_total"))
    neg_placement = F.try_divide(F.col("tp") - positives / 2, F.col("tp_total"))

    def weighted_mean(value: Column, weight: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    def variance_of_mean(value: Column, weight: Column) -> Column:
        return F.try_divide(
            F.abs(
                weighted_mean(value * value, weight) - weighted_mean(value, weight) ** 2
            ),
            F.sum(weight) - 1,
        )

    variance = variance_of_mean(pos_placement, positives) + variance_of_mean(
        neg_placement, negatives
    )
    auc_df = counts.groupBy(*groups).agg(
        weighted_mean(pos_placement, positives).alias("auc_roc"),
        F.sqrt(variance).alias("standard_error"),
    )
    auc = F.col("auc_roc")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("standard_error")
    return auc_df.withColumns(
        {"low": clip(auc - margin, 0.0, 1.0), "high": clip(auc + margin, 0.0, 1.0)}
    )


def best_thresholds(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Find the highest ``threshold`` that maximizes F1 for each :func:`threshold_counts` group with positives.

    The other columns are the :func:`threshold_metrics` when scores at or above it are predicted positive.
    """
    predicted_negatives = {
        "fn": F.col("tp_total") - F.col("tp"),
        "tn": F.col("fp_total") - F.col("fp"),
    }
    candidates = counts.filter(F.col("positives") > 0).withColumns(predicted_negatives)
    best = F.max(
        F.struct(precision_recall_f1()["f1"].alias("f1"), "threshold", *CONFUSION_CELLS)
    ).alias("best")
    return _with_classification_metrics(
        candidates.groupBy(*groups).agg(best).select(*groups, "best.*").drop("f1")
    )


def calibration_curve(
    predictions: DataFrame, groups: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the calibration curve, with one row per non-empty equal-width score bin between 0 and 1.

    In a calibrated model the ``observed_rate`` of positives is close to the ``mean_score``. ``brier`` is the
    bin's mean squared error.
    """
    score, label = F.col("score"), F.col("label")
    bin_no = F.floor(clip(score * num_bins, 0, num_bins - 1)).cast("int")
    return predictions.groupBy(*groups, bin_no.alias("bin_no")).agg(
        F.count("*").alias("n"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("observed_rate"),
        F.avg((score - label) ** 2).alias("brier"),
    )


def approx_roc_curve(
    predictions: DataFrame, groups: Sequence[str], max_points: int = 1000
) -> DataFrame:
    """Approximate the ROC curve and its AUC for groups that contain both classes.

    A single scan sketches each class as ``2 * max_points`` evenly spaced quantiles. The curve built from them
    has at most ``max_points`` thresholds after the origin. The error in each rate is at most
    ``1 / (4 * max_points)`` plus the sketch's rank error.
    """
    num_quantiles = 2 * max_points
    sketches = sketch_quantiles(
        predictions,
        [*groups, "label"],
        "score",
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)],
    )
    quantiles_df = sketches.repartition(*groups).select(
        *groups, "label", F.explode("estimates").alias("threshold")
    )
    score_counts = quantiles_df.groupBy(*groups, "threshold").agg(
        F.sum("label").alias("positives"), F.count("*").alias("size")
    )

    group_window = Window.partitionBy(*groups)
    desc_window = group_window.orderBy(F.desc("threshold"))
    running_count, size = F.col("seen"), F.col("size")
    stride = 2 * num_quantiles // max_points
    downsampled_df = score_counts.withColumns(
        {
            "tp": F.sum("positives").over(desc_window),
            "seen": F.sum(size).over(desc_window),
            "total": F.sum(size).over(group_window),
        }
    ).filter(
        (F.col("total") == 2 * num_quantiles)
        & (F.floor(running_count / stride) > F.floor((running_count - size) / stride))
    )
    counts = downsampled_df.withColumns(
        {
            "point_no": F.row_number().over(desc_window),
            "fp": running_count - F.col("tp"),
            "tp_total": F.lit(num_quantiles),
            "fp_total": F.lit(num_quantiles),
        }
    )
    curve_window = group_window.orderBy("point_no")
    trapezoid_area = (
        (F.col("fpr") - F.lag("fpr").over(curve_window))
        * (F.col("tpr") + F.lag("tpr").over(curve_window))
        / 2
    )
    curve = roc_curve(counts, groups).withColumn("strip", trapezoid_area)
    return curve.select(
        *groups,
        "point_no",
        "threshold",
        "fpr",
        "tpr",
        F.sum("strip").over(group_window).alias("auc_roc"),
    )


def _count_confusion_cell(name: str) -> Column:
    label, predicted = CONFUSION_CELLS[name]
    return F.count_if((F.col("label") == label) & (F.col("predicted") == predicted))


def _with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return confusion_df.withColumns(
        {
            "n": n,
            "accuracy": safe_divide(F.col("tp") + F.col("tn"), n),
            **precision_recall_f1(),
        }
    )


def _auc_aggregates() -> list[Column]:
    tp, fp, positives, negatives = map(F.col, ("tp", "fp", "positives", "negatives"))
    precision = _precision(tp, fp)
    previous_precision = _precision(tp - positives, fp - negatives)
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    areas = {
        "auc_roc": F.try_divide(F.sum(negatives * (tp - positives / 2)), n_negative),
        "auc_pr": F.sum(positives * (precision + previous_precision) / 2),
        "average_precision": F.sum(positives * precision),
    }
    return [
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        *(
            F.when(n_negative > 0, F.try_divide(area, n_positive)).alias(name)
            for name, area in areas.items()
        ),
    ]


def _precision(tp: Column, fp: Column) -> Column:
    return F.coalesce(F.try_divide(tp, tp + fp), F.lit(1.0))


def _with_origin(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add the origin (point 0, with no positive predictions) before each group's first point."""
    origin = {"point_no": 0, "threshold": None, "tp": 0, "fp": 0}
    point = F.struct(*origin)
    origin_point = F.struct(
        *(F.lit(value).alias(name) for name, value in origin.items())
    )
    points = F.when(F.col("point_no") == 1, F.array(origin_point, point)).otherwise(
        F.array(point)
    )
    return counts.select(*groups, "tp_total", "fp_total", F.inline(points))
