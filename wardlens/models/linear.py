"""Score and explain a logistic regression model defined by a table of terms."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.cluster import create_local_table
from wardlens.functions.values import (
    nested_literal,
    predict_label,
    quoted,
    safe_divide,
    sigmoid,
)
from wardlens.operators.relational import to_long
from wardlens.sources.schemas import LINEAR_TERMS


@dataclass(frozen=True)
class Term:
    """A feature's scaling parameters and its coefficient, in log-odds per scaled unit."""

    feature: str
    center: float
    spread: float
    coefficient: float


@dataclass(frozen=True)
class LinearModel:
    """Models log-odds as an intercept plus feature terms. A missing value or a spread of 0 contributes nothing."""

    terms: tuple[Term, ...]
    intercept: float

    @classmethod
    def from_table(
        cls, terms_df: DataFrame, features: Sequence[str], intercept: float
    ) -> LinearModel:
        """Build a model from ``terms_df`` (one row per feature), keeping only the given ``features``."""
        rows = (
            terms_df.filter(F.col("feature").isin(list(features)))
            .select(*LINEAR_TERMS.columns)
            .collect()
        )
        return cls(tuple(Term(*row) for row in sorted(rows)), intercept)

    @classmethod
    def unscaled(
        cls, features: Sequence[str], coefficients: Sequence[float], intercept: float
    ) -> LinearModel:
        """Build a model with no scaling, for features that are already preprocessed."""
        return cls(
            tuple(
                Term(name, 0.0, 1.0, weight)
                for name, weight in zip(features, coefficients)
            ),
            intercept,
        )

    @property
    def features(self) -> list[str]:
        """The feature names, in term order."""
        return [term.feature for term in self.terms]

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each ``coefficient`` with its ``abs_rank`` (largest magnitude first), then the unranked intercept."""
        ranked_terms = sorted(
            self.terms, key=lambda term: (-abs(term.coefficient), term.feature)
        )
        rows = [
            (term.feature, term.coefficient, rank)
            for rank, term in enumerate(ranked_terms, start=1)
        ]
        rows.append(("intercept", self.intercept, None))
        return create_local_table(
            spark, "feature string, coefficient double, abs_rank int", rows
        )

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``log_odds``, ``probability`` and ``predicted`` (above 0.5). Supports streaming."""
        contributions = [
            _contribution_sql(term)
            for term in self.terms
            if term.coefficient and term.spread
        ]
        # Extreme inputs can overflow to both +inf and -inf; treat the resulting NaN sum as 0.
        log_odds = (
            F.nanvl(F.expr(_balanced_sum_sql(["0D", *contributions])), F.lit(0.0))
            + self.intercept
        )
        return (
            df.select(*keep_cols, log_odds.alias("log_odds"))
            .withColumn("probability", sigmoid(F.col("log_odds")))
            .withColumn("predicted", predict_label("probability", inclusive=False))
        )

    def shapley_values(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        background: DataFrame | None = None,
    ) -> DataFrame:
        """Return the raw ``value``, scaled ``z`` and Shapley value ``phi`` (in log-odds) for each row and term.

        ``phi`` is relative to the feature means of ``background``, which defaults to ``df``. ``base_value`` is
        the log-odds at those means.
        """
        background_long_df = self._cells(df if background is None else background, ())
        mean_by_position = dict(
            background_long_df.groupBy("position").agg(F.avg("z")).collect()
        )
        means = [
            mean_by_position.get(position, 0.0) for position in range(len(self.terms))
        ]
        base_value = self.intercept + math.fsum(
            term.coefficient * mean for term, mean in zip(self.terms, means)
        )
        phi = F.col("term.coefficient") * (
            F.col("z") - F.get(nested_literal(means, "array<double>"), "position")
        )
        return self._cells(df, keep_cols).select(
            *keep_cols,
            "feature",
            "value",
            "z",
            (phi + 0.0).alias("phi"),
            F.lit(base_value).alias("base_value"),
        )

    def _cells(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        terms = nested_literal(
            list(map(asdict, self.terms)), f"array<struct<{LINEAR_TERMS.ddl}>>"
        )
        long_df = to_long(df, self.features, keep_cols).withColumn(
            "term", F.get(terms, "position")
        )
        return long_df.withColumn(
            "z",
            safe_divide(F.col("value") - F.col("term.center"), F.col("term.spread")),
        )


def _contribution_sql(term: Term) -> str:
    """Build SQL for a term's log-odds contribution, kept short so that dozens fit in one codegen method."""
    value = f"double({quoted(term.feature)})"
    return f"if(abs({value}) < double('inf'), ({value} - {term.center}D) * {term.coefficient / term.spread}D, 0)"


def _balanced_sum_sql(exprs: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree, which stays shallow for any number of terms."""
    middle = len(exprs) // 2
    return (
        f"({_balanced_sum_sql(exprs[:middle])} + {_balanced_sum_sql(exprs[middle:])})"
        if middle
        else exprs[0]
    )
