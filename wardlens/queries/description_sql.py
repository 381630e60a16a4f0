"""DuckDB reference SQL for the expected results of :mod:`wardlens.queries.description`."""

from wardlens.plans.study import BOX_FEATURES, HISTOGRAM_FEATURES
from wardlens.queries.features_sql import MATRIX_LONG_CTE
from wardlens.queries.preparation_sql import REGISTRY_LONG_CTE


def _two_tailed_p_value_sql(statistic: str, log_density: str) -> str:
    """Build SQL for twice the integral of a density in ``x`` above ``statistic``, using log-spaced offsets."""
    log_density_at_x = log_density.replace("{x}", f"({statistic} + exp(k / 8))")
    return f"2 * list_sum(list_transform(range(-320, 320), lambda k: exp({log_density_at_x} + k / 8))) / 8"


_T_DENSITY = "lgamma((df + 1) / 2) - lgamma(df / 2) - ln(df * pi()) / 2 - (df + 1) / 2 * ln(1 + {x} * {x} / df)"
_NORMAL_DENSITY = "-ln(2 * pi()) / 2 - {x} * {x} / 2"

# CTEs that compute descriptive statistics from a long-format table named cells.
_STATISTICS_CTES = f"""
value_counts AS (SELECT feature, value, count(value) AS n FROM cells GROUP BY ALL),
kinds AS (
    SELECT feature, sum(n)::BIGINT AS n_values, count(value) AS n_distinct, min(value) AS min_value,
           max(value) AS max_value, first(value ORDER BY n DESC, value) AS mode_value, max(n) AS mode_count,
           CASE WHEN n_distinct = 2 AND min_value = 0 AND max_value = 1 THEN 'binary'
                WHEN n_distinct > 5 THEN 'continuous' ELSE 'categorical' END AS kind
    FROM value_counts GROUP BY feature
),
moments AS (
    SELECT feature, count(value) FILTER (mortality = 0) AS n_0, count(value) FILTER (mortality = 1) AS n_1,
           avg(value) AS mean_all, stddev_samp(value) AS sd_all,
           avg(value) FILTER (mortality = 0) AS mean_0, stddev_samp(value) FILTER (mortality = 0) AS sd_0,
           avg(value) FILTER (mortality = 1) AS mean_1, stddev_samp(value) FILTER (mortality = 1) AS sd_1,
           sd_0 * sd_0 / n_0 AS a, sd_1 * sd_1 / n_1 AS b, (mean_0 - mean_1) / sqrt(nullif(a + b, 0)) AS t_statistic,
           pow(nullif(a + b, 0), 2) / (a * a / (n_0 - 1) + b * b / (n_1 - 1)) AS df
    FROM cells JOIN kinds USING (feature) WHERE kind = 'continuous' GROUP BY feature
),
welch AS (
    SELECT *, if(tails < 1e-300, 0, tails) AS p_value
    FROM (SELECT *, {_two_tailed_p_value_sql("abs(t_statistic)", _T_DENSITY)} AS tails FROM moments)
),
leveled AS (
    SELECT feature, n_distinct, coalesce(value, -1) AS level, mortality, count(*) AS n
    FROM cells JOIN kinds USING (feature) WHERE n_distinct <= 5 GROUP BY ALL
),
crosstab AS (
    SELECT feature, n_distinct, level, mortality, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT feature, n_distinct, level FROM leveled)
    JOIN (SELECT DISTINCT feature, mortality FROM leveled) USING (feature)
    LEFT JOIN leveled USING (feature, n_distinct, level, mortality)
),
expected AS (
    SELECT *, sum(n) OVER (PARTITION BY feature, level) * sum(n) OVER (PARTITION BY feature, mortality)
              / sum(n) OVER (PARTITION BY feature) AS e
    FROM crosstab WHERE n_distinct <= 2
),
statistics AS (
    SELECT feature, (count(DISTINCT level) - 1)::INT AS df,
           if(df = 1, sum(pow(greatest(abs(n - e) - 0.5, 0), 2) / e), sum(pow(n - e, 2) / e)) AS statistic
    FROM expected GROUP BY feature HAVING count(DISTINCT level) > 1 AND count(DISTINCT mortality) > 1
),
chi_square AS (
    SELECT feature, df, statistic, if(tail < 1e-300, 0, tail) AS p_value
    FROM (
        SELECT *, if(df = 2, exp(-statistic / 2), {_two_tailed_p_value_sql("sqrt(statistic)", _NORMAL_DENSITY)}) AS tail
        FROM statistics
    )
),
shares AS (
    SELECT feature, level, count(*) FILTER (value = level) AS count_all,
           count(*) FILTER (value = level AND mortality = 0) AS count_0,
           count(*) FILTER (value = level AND mortality = 1) AS count_1, count_all / count(*) * 100 AS pct_all,
           count_0 / greatest(count(*) FILTER (mortality = 0), 1) * 100 AS pct_0,
           count_1 / greatest(count(*) FILTER (mortality = 1), 1) * 100 AS pct_1
    FROM cells JOIN (SELECT *, if(kind = 'binary', 1, mode_value) AS level FROM kinds) USING (feature)
    WHERE kind <> 'continuous' GROUP BY feature, level
),
table_one AS (
    SELECT feature, kind, mean_all, sd_all, mean_0, sd_0, mean_1, sd_1, shares.* EXCLUDE (feature),
           coalesce(welch.p_value, chi_square.p_value) AS p_value
    FROM kinds LEFT JOIN welch USING (feature) LEFT JOIN shares USING (feature) LEFT JOIN chi_square USING (feature)
    WHERE NOT regexp_matches(feature, '_(first|last)$')
)
"""

_REGISTRY_WITH_CLAUSE = f"WITH {REGISTRY_LONG_CTE}, {_STATISTICS_CTES}"

FEATURE_KINDS_SQL = f"{_REGISTRY_WITH_CLAUSE} SELECT * FROM kinds"
WELCH_TESTS_SQL = f"{_REGISTRY_WITH_CLAUSE} SELECT feature, n_0, n_1, mean_0, mean_1, t_statistic, df, p_value FROM welch"
CHI_SQUARE_TESTS_SQL = f"{_REGISTRY_WITH_CLAUSE} SELECT * FROM chi_square"
LEVEL_COUNTS_SQL = (
    f"{_REGISTRY_WITH_CLAUSE} SELECT feature, level, mortality, n FROM crosstab"
)
TABLE_ONE_SQL = f"{_REGISTRY_WITH_CLAUSE} SELECT * FROM table_one"
STUDY_TABLE_ONE_SQL = (
    f"WITH {MATRIX_LONG_CTE}, {_STATISTICS_CTES} SELECT * FROM table_one"
)

MISSINGNESS_SQL = f"""
WITH {REGISTRY_LONG_CTE},
gaps AS (SELECT feature, count(*) - count(value) AS n_missing, count(*) AS n_rows FROM cells GROUP BY feature)
SELECT (row_number() OVER (ORDER BY n_missing DESC, feature))::INT AS place, feature, n_missing,
       n_missing / n_rows AS share_missing, (sum(n_missing) OVER ())::BIGINT AS total_missing
FROM gaps QUALIFY place <= 15
"""


def _format_cell_sql(group: str) -> str:
    mean, sd = (
        f"coalesce(printf('%.2f', {stat}_{group}), 'nan')" for stat in ("mean", "sd")
    )
    return f"if(kind = 'continuous', {mean} || ' ± ' || {sd}, printf('%d (%.1f%%)', count_{group}, pct_{group}))"


TABLE_ONE_TEXT_SQL = f"""{_REGISTRY_WITH_CLAUSE},
sizes AS (SELECT count(*) AS n, count(*) FILTER (mortality = 0) AS n_0, n - n_0 AS n_1 FROM registry_stays)
SELECT 0 AS row_no, 'Characteristic' AS characteristic, printf('Overall (N=%d)', n) AS overall,
       printf('Survivors (0) (N=%d)', n_0) AS survivors, printf('Non-survivors (1) (N=%d)', n_1) AS non_survivors,
       'p-value' AS p_value
FROM sizes
UNION ALL
SELECT 1, 'N (%)', '-', printf('%d (%.1f%%)', n_0, n_0 / n * 100), printf('%d (%.1f%%)', n_1, n_1 / n * 100), ''
FROM sizes
UNION ALL
SELECT (row_number() OVER (ORDER BY feature) + 1)::INT,
       CASE kind WHEN 'continuous' THEN feature WHEN 'binary' THEN feature || ' (1, N (%))'
                 ELSE feature || ' (' || coalesce((level + 0.0)::VARCHAR, 'N/A') || ', N (%))' END,
       {_format_cell_sql("all")}, {_format_cell_sql("0")}, {_format_cell_sql("1")}, coalesce(printf('%.3g', p_value), 'N/A')
FROM table_one
"""

_TRIMMED_WITH_CLAUSE = f"""
WITH {REGISTRY_LONG_CTE},
bounds AS (
    SELECT feature, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.99) AS p99
    FROM cells WHERE feature IN {HISTOGRAM_FEATURES} GROUP BY feature HAVING count(DISTINCT value) > 5
),
kept AS (
    SELECT feature, mortality, value, min(value) OVER whole AS lo, max(value) OVER whole AS hi
    FROM cells JOIN bounds USING (feature) WHERE value IS NOT NULL AND (p01 = p99 OR value BETWEEN p01 AND p99)
    WINDOW whole AS (PARTITION BY feature)
)
"""

HISTOGRAMS_SQL = f"""{_TRIMMED_WITH_CLAUSE}
SELECT feature, mortality, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high, count(*) AS n
FROM (SELECT *, if(hi = lo, 0, least(29, floor(30 * (value - lo) / (hi - lo))))::INT AS bin_no FROM kept) GROUP BY ALL
"""

DENSITIES_SQL = f"""{_TRIMMED_WITH_CLAUSE},
kernels AS (
    SELECT feature, mortality, lo, hi, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM kept GROUP BY feature, mortality, lo, hi HAVING count(DISTINCT value) > 1
),
grid AS (SELECT *, unnest(range(200))::INT AS point_no FROM kernels),
heights AS (
    SELECT feature, mortality, point_no, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM grid) JOIN kept USING (feature, mortality)
    GROUP BY feature, mortality, point_no, x, bandwidth
)
SELECT * REPLACE (if(density < 1e-300, 0, density) AS density) FROM heights
"""

BOX_STATISTICS_SQL = f"""
WITH {REGISTRY_LONG_CTE},
quartiles AS (
    SELECT feature, mortality, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM cells WHERE feature IN {BOX_FEATURES} AND value IS NOT NULL GROUP BY ALL
),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM cells JOIN quartiles USING (feature, mortality)
)
SELECT feature, mortality, n, least(min(value) FILTER (inside), q1) AS whisker_low, q1, median, q3,
       greatest(max(value) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY feature, mortality, n, q1, median, q3
"""
