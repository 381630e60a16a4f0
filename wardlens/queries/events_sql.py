"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`wardlens.queries.events`."""

from wardlens.queries.cohort_sql import COHORT_CTES

ALL_EVENTS_SQL = """
SELECT 'chart' AS source, itemid, subject_id, hadm_id, valuenum FROM chartevents
UNION ALL SELECT 'lab', itemid, subject_id, hadm_id, valuenum FROM labevents
"""

LABS_IN_WINDOW_SQL = """
SELECT stay_id, row_seq, itemid, charttime, CASE WHEN isfinite(valuenum) THEN valuenum END AS valuenum,
       (epoch_us(charttime) - epoch_us(intime)) / 3600e6 AS hours_in
FROM labevents JOIN icustays USING (hadm_id) WHERE charttime BETWEEN intime AND intime + INTERVAL 6 HOUR
"""

CANONICAL_MEASUREMENTS_SQL = """
SELECT row_seq, stay_id, charttime,
       CASE WHEN itemid = 220045 THEN 'heart_rate' WHEN itemid = 220210 THEN 'respiratory_rate'
            WHEN itemid = 220052 THEN 'map' WHEN itemid = 220179 THEN 'sbp' WHEN itemid = 220180 THEN 'dbp'
            WHEN itemid = 220277 THEN 'spo2' WHEN itemid IN (223761, 223762) THEN 'temperature'
            WHEN itemid IN (226730, 226707) THEN 'height_cm'
            WHEN itemid IN (226512, 224639, 226531) THEN 'weight_kg' END AS concept,
       CASE itemid WHEN 223761 THEN (valuenum - 32) * 5 / 9 WHEN 226707 THEN valuenum * 2.54
                   WHEN 226531 THEN valuenum * 0.453592 ELSE valuenum END AS canonical_value
FROM chartevents
WHERE isfinite(valuenum) AND CASE concept WHEN 'height_cm' THEN canonical_value > 50 AND canonical_value < 250
                                          WHEN 'weight_kg' THEN canonical_value > 20 AND canonical_value < 300
                                          ELSE concept IS NOT NULL END
"""

FIRST_READINGS_SQL = """
SELECT stay_id, itemid, row_seq, charttime, valuenum, (epoch_us(charttime) - epoch_us(intime)) / 60e6 AS wait_minutes
FROM chartevents JOIN icustays USING (stay_id)
WHERE isfinite(valuenum) AND charttime BETWEEN intime AND intime + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY stay_id, itemid ORDER BY charttime, row_seq) = 1
"""

DISTINCT_READINGS_SQL = """
SELECT stay_id, itemid, charttime, min(position) AS row_seq, first(value ORDER BY position) AS valuenum,
       count(*) AS n_copies, count(DISTINCT value) > 1 AS conflicting
FROM (SELECT *, row_seq AS position, CASE WHEN isfinite(valuenum) THEN valuenum END AS value FROM chartevents)
GROUP BY 1, 2, 3
"""

MEASUREMENT_QUANTILES_SQL = f"""
SELECT source, itemid, count(*) AS n_values, min(valuenum) AS min_value, quantile_cont(valuenum, 0.01) AS p01,
       quantile_cont(valuenum, 0.25) AS p25, quantile_cont(valuenum, 0.5) AS p50, quantile_cont(valuenum, 0.75) AS p75,
       quantile_cont(valuenum, 0.99) AS p99, max(valuenum) AS max_value
FROM ({ALL_EVENTS_SQL}) WHERE isfinite(valuenum) GROUP BY ALL
"""

ITEM_COVERAGE_SQL = f"""
WITH {COHORT_CTES}
SELECT source, itemid, count(*) AS n_rows, count(*) FILTER (NOT coalesce(isfinite(valuenum), false)) AS n_missing,
       count(DISTINCT subject_id) AS n_subjects, count(DISTINCT hadm_id) AS n_admissions
FROM ({ALL_EVENTS_SQL}) SEMI JOIN cohort USING (subject_id) GROUP BY ALL
"""

FIRST_WEEK_SQL = """
WITH anchored AS (
    SELECT user_id, event_type, ts, event_id, CASE WHEN isfinite(value) THEN value END AS value,
           min(ts) OVER (PARTITION BY user_id) AS first_seen
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT user_id, event_type, count(value) AS n_values, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value, stddev_samp(value) AS std_value,
       first(value ORDER BY ts, event_id, value) FILTER (value IS NOT NULL) AS start_value,
       last(value ORDER BY ts, event_id, value) FILTER (value IS NOT NULL) AS end_value,
       end_value - start_value AS delta
FROM anchored WHERE ts <= first_seen + INTERVAL 168 HOUR GROUP BY 1, 2
"""
