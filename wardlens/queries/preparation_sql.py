"""DuckDB reference SQL for the non-randomized queries in :mod:`wardlens.queries.preparation`."""

from wardlens.plans.study import NON_FEATURE_COLUMNS
from wardlens.sources.schemas import REGISTRY_FEATURES, REGISTRY_STAYS

# CTE that unpivots the registry to one row per stay and feature.
REGISTRY_LONG_CTE = f"""
cells AS (
    SELECT stay_id, mortality, feature, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (
        SELECT stay_id, mortality, unnest({list(REGISTRY_FEATURES)}) AS feature,
               unnest([{", ".join(f"{name}::DOUBLE" for name in REGISTRY_FEATURES)}]) AS raw
        FROM registry_stays
    )
)
"""

# CTEs that clip, impute and then scale any long-format table named `cells`.
PREPROCESSING_CTES = """
bounds AS (
    SELECT feature, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.99) AS p99 FROM cells GROUP BY feature
),
clipped AS (
    SELECT * REPLACE (
        CASE WHEN p01 >= p99 THEN value WHEN value < p01 THEN p01 WHEN value > p99 THEN p99 ELSE value END AS value
    )
    FROM cells JOIN bounds USING (feature)
),
medians AS (SELECT feature, median(value) AS fill_value FROM clipped WHERE value IS NOT NULL GROUP BY feature),
filled AS (SELECT *, coalesce(value, fill_value) AS ready FROM clipped JOIN medians USING (feature)),
rules AS (
    SELECT feature, p01, p99, p01 < p99 AS clipped, fill_value, count(*) - count(value) AS n_filled,
           if(min(ready) = max(ready), min(ready), avg(ready)) AS center,
           if(min(ready) = max(ready), 1, stddev_pop(ready)) AS spread
    FROM filled GROUP BY feature, p01, p99, fill_value
),
scaled AS (SELECT stay_id, mortality, feature, (ready - center) / spread AS z FROM filled JOIN rules USING (feature))
"""

_PREPROCESSING_WITH_CLAUSE = f"WITH {REGISTRY_LONG_CTE}, {PREPROCESSING_CTES}"

WINSORIZED_SQL = f"""{_PREPROCESSING_WITH_CLAUSE}
SELECT stay_id, mortality,
       {", ".join(f"max(value) FILTER (feature = '{name}') AS {name}" for name in REGISTRY_FEATURES)}
FROM clipped GROUP BY stay_id, mortality
"""

STANDARDIZED_SQL = (
    f"{_PREPROCESSING_WITH_CLAUSE} SELECT stay_id, feature, z FROM scaled"
)

PREPROCESSING_RULES_SQL = f"{_PREPROCESSING_WITH_CLAUSE} SELECT * FROM rules"

IMPUTED_SQL = f"""
WITH {REGISTRY_LONG_CTE}
SELECT stay_id, feature, coalesce(value, middle) AS filled_value, value IS NULL AS imputed
FROM cells JOIN (SELECT feature, median(value) AS middle FROM cells GROUP BY feature) USING (feature)
WHERE middle IS NOT NULL
"""

COLUMN_ROLES_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               CASE WHEN '{name}' = 'mortality' THEN 'label' WHEN '{name}' IN {NON_FEATURE_COLUMNS} THEN 'excluded'
                    WHEN count(*) = 0 THEN 'empty' ELSE 'feature' END AS role, count(*) AS n_values
        FROM registry_stays WHERE {f"isfinite({name})" if data_type == "double" else f"{name} IS NOT NULL"}"""
    for name, data_type in REGISTRY_STAYS.columns.items()
)

CLASS_WEIGHTS_SQL = """
SELECT stay_id, mortality,
       count(*) OVER () / (count(DISTINCT mortality) OVER () * count(*) OVER (PARTITION BY mortality)) AS weight
FROM registry_stays
"""

# Brute-force nearest neighbour search, suitable only for small test datasets.
MINORITY_NEIGHBOURS_SQL = f"""{_PREPROCESSING_WITH_CLAUSE},
rare AS (
    SELECT mortality FROM registry_stays GROUP BY mortality
    QUALIFY count(*) OVER () = 2 AND row_number() OVER (ORDER BY count(*), mortality DESC) = 1
),
points AS (
    SELECT stay_id, mortality, list(z ORDER BY feature) AS vector FROM scaled JOIN rare USING (mortality) GROUP BY ALL
),
distances AS (
    SELECT a.stay_id, b.stay_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM points a JOIN points b ON a.mortality = b.mortality AND a.stay_id <> b.stay_id
)
SELECT *, (row_number() OVER (PARTITION BY stay_id ORDER BY distance, neighbour_id))::INT AS place
FROM distances QUALIFY place <= 5
"""
