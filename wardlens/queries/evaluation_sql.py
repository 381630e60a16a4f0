"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`wardlens.queries.evaluation`."""

VALID_SCORES_SQL = """
SELECT *, (score >= 0.5)::INT AS predicted FROM risk_scores WHERE isfinite(score) AND mortality IN (0, 1)
"""

SUMMARY_METRIC_COLUMNS = (
    "auc_roc, auc_pr, accuracy, death_precision, death_recall, death_f1"
)


def metric_ctes(group_cols: str) -> str:
    """Build CTEs that compute curve ``points`` and ``metrics`` per group from a table named ``scored``."""
    return f"""
    tied AS (
        SELECT {group_cols}, score AS threshold, sum(mortality) AS deaths, sum(1 - mortality) AS survivors,
               sum(mortality * predicted) AS hits, sum((1 - mortality) * predicted) AS alarms
        FROM scored GROUP BY ALL
    ),
    points AS (
        SELECT *, row_number() OVER falling AS point_no, (sum(deaths) OVER falling)::BIGINT AS caught,
               (sum(survivors) OVER falling)::BIGINT AS flagged,
               caught / nullif(sum(deaths) OVER whole, 0) AS tpr, flagged / nullif(sum(survivors) OVER whole, 0) AS fpr,
               caught / (caught + flagged) AS ppv
        FROM tied WINDOW whole AS (PARTITION BY {group_cols}), falling AS (PARTITION BY {group_cols} ORDER BY threshold DESC)
    ),
    steps AS (
        SELECT *, lag(tpr, 1, 0) OVER along AS last_tpr, lag(fpr, 1, 0) OVER along AS last_fpr,
               lag(ppv, 1, 1) OVER along AS last_ppv
        FROM points WINDOW along AS (PARTITION BY {group_cols} ORDER BY point_no)
    ),
    metrics AS (
        SELECT {group_cols}, sum(deaths)::BIGINT AS n_deaths, sum(survivors)::BIGINT AS n_survivors,
               n_deaths + n_survivors AS n, sum((fpr - last_fpr) * (tpr + last_tpr) / 2) AS auc_roc,
               if(n_survivors > 0, sum((tpr - last_tpr) * (ppv + last_ppv) / 2), NULL) AS auc_pr,
               if(n_survivors > 0, sum((tpr - last_tpr) * ppv), NULL) AS average_precision,
               sum(hits)::BIGINT AS tp, sum(alarms)::BIGINT AS fp, n_deaths - tp AS fn, n_survivors - fp AS tn,
               (tp + tn) / n AS accuracy, tp / greatest(tp + fp, 1) AS death_precision,
               tp / greatest(tp + fn, 1) AS death_recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS death_f1
        FROM steps GROUP BY {group_cols}
    )
    """


_METRICS_WITH_CLAUSE = f"WITH scored AS ({VALID_SCORES_SQL}), {metric_ctes('model')}"

ROC_CURVE_SQL = f"""{_METRICS_WITH_CLAUSE}
SELECT model, point_no, threshold, caught AS tp, flagged AS fp, fpr, tpr FROM points
UNION ALL SELECT model, 0, NULL, 0, 0, 0 * fpr, 0 * tpr FROM points WHERE point_no = 1
"""

PRECISION_RECALL_CURVE_SQL = f"""{_METRICS_WITH_CLAUSE}
SELECT model, point_no, threshold, tpr AS recall_value, ppv AS precision_value FROM points
UNION ALL SELECT model, 0, NULL, 0, 1 FROM points WHERE point_no = 1
"""

AUC_METRICS_SQL = f"{_METRICS_WITH_CLAUSE} SELECT model, n_deaths, n_survivors, auc_roc, auc_pr, average_precision FROM metrics"

MODEL_COMPARISON_SQL = (
    f"{_METRICS_WITH_CLAUSE} SELECT model, {SUMMARY_METRIC_COLUMNS} FROM metrics"
)

ROC_AUC_INTERVALS_SQL = f"""{_METRICS_WITH_CLAUSE},
placed AS (
    SELECT s.model, mortality, if(mortality = 1, 1 - (fpr + last_fpr) / 2, (tpr + last_tpr) / 2) AS share
    FROM scored s JOIN steps ON s.model = steps.model AND score = threshold
),
classes AS (SELECT model, avg(share) AS area, var_samp(share) / count(*) AS part FROM placed GROUP BY model, mortality)
SELECT model, avg(area) AS auc_roc, if(count(part) = 2, sqrt(sum(part)), NULL) AS standard_error,
       if(count(part) = 2, greatest(auc_roc - 1.959963984540054 * standard_error, 0), NULL) AS low,
       if(count(part) = 2, least(auc_roc + 1.959963984540054 * standard_error, 1), NULL) AS high
FROM classes GROUP BY model
"""

BEST_THRESHOLDS_SQL = f"""{_METRICS_WITH_CLAUSE}
SELECT model, threshold, n_survivors - flagged AS tn, flagged AS fp, n_deaths - caught AS fn, caught AS tp, n,
       (tp + tn) / n AS accuracy, ppv AS death_precision, tpr AS death_recall, 2 * tp / (2 * tp + fp + fn) AS death_f1
FROM points JOIN (SELECT model, n, n_deaths, n_survivors FROM metrics WHERE n_deaths > 0) USING (model)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY death_f1 DESC, threshold DESC) = 1
"""

CALIBRATION_SQL = f"""
SELECT model, least(greatest(floor(10 * score), 0), 9)::INT AS bin_no, count(*) AS n, avg(score) AS mean_score,
       avg(mortality) AS observed_rate, avg(pow(score - mortality, 2)) AS brier
FROM ({VALID_SCORES_SQL}) GROUP BY ALL
"""

SUBGROUP_ERRORS_SQL = f"""
WITH scored AS (
    SELECT model, score, predicted, s.mortality, unnest(['first_careunit', 'gender_numeric']) AS attribute,
           unnest([first_careunit, gender_numeric::VARCHAR]) AS subgroup
    FROM ({VALID_SCORES_SQL}) s JOIN registry_stays USING (stay_id)
), {metric_ctes("model, attribute, subgroup")}
SELECT model, attribute, subgroup, n, n_deaths, fn, fp, auc_roc FROM metrics
"""

CONFUSION_SQL = f"""
SELECT model, rule, count(*) FILTER (mortality = 0 AND NOT dead) AS tn, count(*) FILTER (mortality = 0 AND dead) AS fp,
       count(*) FILTER (mortality = 1 AND NOT dead) AS fn, count(*) FILTER (mortality = 1 AND dead) AS tp
FROM (
    SELECT *, unnest(['inclusive', 'strict']) AS rule, unnest([score >= 0.5, score > 0.5]) AS dead
    FROM ({VALID_SCORES_SQL})
) GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH decided AS (SELECT *, (score > 0.5)::INT AS called, unnest([0, 1]) AS class FROM ({VALID_SCORES_SQL})),
classes AS (
    SELECT model, class, count(*) FILTER (mortality = class AND called = class) AS hits,
           count(*) FILTER (mortality = class) AS members,
           hits / greatest(count(*) FILTER (called = class), 1) AS p, hits / greatest(members, 1) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM decided GROUP BY model, class
)
SELECT model, class::VARCHAR AS label, p AS precision_value, r AS recall_value, f AS f1, members AS support FROM classes
UNION ALL SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(members)::BIGINT FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted avg', sum(p * members) / sum(members), sum(r * members) / sum(members),
                 sum(f * members) / sum(members), sum(members)::BIGINT FROM classes GROUP BY model
"""
