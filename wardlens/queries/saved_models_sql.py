"""DuckDB reference SQL for :mod:`wardlens.queries.saved_models`, excluding tree Shapley values."""

from wardlens.plans.study import CORRECTED
from wardlens.queries.evaluation_sql import SUMMARY_METRIC_COLUMNS, metric_ctes
from wardlens.queries.features_sql import feature_matrix_sql
from wardlens.queries.preparation_sql import REGISTRY_LONG_CTE
from wardlens.sources.schemas import REGISTRY_FEATURES

_LINEAR_WITH_CLAUSE = f"""
WITH {REGISTRY_LONG_CTE},
terms AS (
    SELECT *, coalesce((value - center) / nullif(spread, 0), 0) AS z, avg(z) OVER (PARTITION BY feature) AS mean_z,
           coefficient * (z - mean_z) AS phi
    FROM cells JOIN linear_terms USING (feature)
)
"""

LINEAR_SCORES_SQL = f"""{_LINEAR_WITH_CLAUSE}
SELECT stay_id, coalesce(sum(coefficient * z), 0) - 2 AS log_odds, 1 / (1 + exp(-log_odds)) AS probability,
       (probability > 0.5)::INT AS predicted
FROM registry_stays LEFT JOIN terms USING (stay_id) GROUP BY stay_id
"""

LINEAR_SHAPLEY_SQL = f"""{_LINEAR_WITH_CLAUSE}
SELECT stay_id, feature, z, phi, sum(coefficient * mean_z) OVER (PARTITION BY stay_id) - 2 AS base_value FROM terms
"""

DOT_ROWS_SQL = f"""{_LINEAR_WITH_CLAUSE},
places AS (
    SELECT feature, (row_number() OVER (ORDER BY avg(abs(phi)) DESC, feature))::INT AS place FROM terms GROUP BY feature
)
SELECT stay_id, feature, place, value AS raw_value, phi FROM terms JOIN places USING (feature) WHERE place <= 20
"""

TREE_SCORES_SQL = f"""
WITH RECURSIVE {REGISTRY_LONG_CTE},
tree_nodes AS (
    SELECT model, tree_id, generate_subscripts(nodes, 1) - 1 AS position, unnest(nodes, recursive := true)
    FROM ensemble_trees WHERE model IN ('forest', 'boosted')
),
walk AS (
    SELECT stay_id, unnest((SELECT list(tree_id) FROM ensemble_trees)) AS tree_id, 0 AS position FROM registry_stays
    UNION ALL
    SELECT stay_id, tree_id, if(value > threshold, right_child, left_child)
    FROM walk JOIN tree_nodes USING (tree_id, position) JOIN cells USING (stay_id, feature)
)
SELECT model, stay_id, if(model = 'forest', avg(leaf_value), sum(leaf_value)) AS model_output,
       if(model = 'forest', model_output, 1 / (1 + exp(-model_output))) AS probability,
       (probability >= 0.5)::INT AS predicted
FROM walk JOIN tree_nodes USING (tree_id, position) WHERE feature IS NULL GROUP BY model, stay_id
"""

VALIDATION_SQL = f"""
WITH outputs AS (
    SELECT model, stay_id, model_output, predicted FROM ({TREE_SCORES_SQL})
    UNION ALL SELECT 'logistic', stay_id, log_odds, predicted FROM ({LINEAR_SCORES_SQL})
),
scored AS (
    SELECT model, round(model_output, 9) AS score, predicted, mortality FROM outputs JOIN registry_stays USING (stay_id)
), {metric_ctes("model")}
SELECT model, n, {SUMMARY_METRIC_COLUMNS} FROM metrics
"""

_UNLABELLED_STAYS_CTES = """
corrected_cohort AS (SELECT * FROM icustays WHERE intime IS NOT NULL),
deaths AS (SELECT subject_id, hadm_id, stay_id, NULL AS deathtime FROM icustays)
"""
_REGISTRY_FEATURE_EXPRS = ", ".join(
    f"round({name}{' * 9 / 5 + 32' if name == 'temperature_mean' else ''}, 9) AS {name}"
    for name in REGISTRY_FEATURES
)

# Shadow `registry_stays` with the hospital's own stays to reuse the linear and tree scoring queries above.
STAY_RISKS_SQL = f"""
WITH registry_stays AS MATERIALIZED (
    SELECT stay_id, subject_id, hadm_id, first_careunit, intime, 0 AS los_hours, mortality, {_REGISTRY_FEATURE_EXPRS}
    FROM ({feature_matrix_sql(CORRECTED, _UNLABELLED_STAYS_CTES)})
),
scores AS (
    SELECT 'logistic' AS model, stay_id, probability, predicted FROM ({LINEAR_SCORES_SQL})
    UNION ALL SELECT model, stay_id, probability, predicted FROM ({TREE_SCORES_SQL})
)
SELECT scores.*, subject_id, {" + ".join(f"({name} IS NULL)::INT" for name in REGISTRY_FEATURES)} AS n_missing
FROM scores JOIN registry_stays USING (stay_id)
"""
