"""DuckDB reference SQL for the expected results of :mod:`wardlens.queries.cohort`."""

# CTEs for the published cohort, the corrected cohort (intact first-stay rows) and the earliest death time per stay.
COHORT_CTES = """
ordered_stays AS (
    SELECT *, (epoch_us(outtime) - epoch_us(intime)) / 3600e6 AS los_hours,
           row_number() OVER (PARTITION BY subject_id ORDER BY intime NULLS LAST, stay_id) AS place
    FROM icustays
),
cohort AS (
    SELECT * FROM (
        SELECT subject_id,
               arg_min(COLUMNS('^(hadm_id|stay_id|.*_careunit|intime|outtime|los_hours)$'), place)
        FROM ordered_stays GROUP BY subject_id
    ) WHERE los_hours >= 6
),
first_stays AS (SELECT * EXCLUDE (place) FROM ordered_stays WHERE place = 1),
corrected_cohort AS (SELECT * FROM first_stays WHERE los_hours >= 6),
deaths AS (SELECT subject_id, hadm_id, stay_id, min(deathtime) AS deathtime FROM label_death GROUP BY ALL)
"""

COHORT_SQL = f"""
WITH {COHORT_CTES}
SELECT cohort.*, deathtime, deathtime IS NOT NULL AS mortality
FROM cohort LEFT JOIN label_death USING (subject_id, hadm_id, stay_id)
"""

CORRECTED_COHORT_SQL = f"""
WITH {COHORT_CTES}
SELECT corrected_cohort.*, deathtime, (deathtime IS NOT NULL)::INT AS mortality
FROM corrected_cohort LEFT JOIN deaths USING (subject_id, hadm_id, stay_id)
"""

ATTRITION_SQL = f"""
WITH {COHORT_CTES},
steps(step_no, step, n) AS (
    SELECT 1, 'Initial patients', count(*) FROM patients
    UNION ALL SELECT 2, 'Patients with ICU stay', count(*) FROM patients SEMI JOIN icustays USING (subject_id)
    UNION ALL SELECT 3, 'First ICU stay only', count(DISTINCT subject_id) FROM icustays
    UNION ALL SELECT 4, 'ICU stay ≥ 6 hours', count(*) FROM cohort
    UNION ALL SELECT 5, 'Final cohort', count(*) FROM cohort LEFT JOIN label_death USING (subject_id, hadm_id, stay_id)
)
SELECT *, coalesce(n - lead(n) OVER (ORDER BY step_no), 0) AS excluded FROM steps
"""

CLASS_BALANCE_SQL = f"""
WITH {COHORT_CTES},
labelled AS (
    SELECT first_careunit, (deathtime IS NOT NULL)::INT AS mortality
    FROM cohort LEFT JOIN deaths USING (subject_id, hadm_id, stay_id)
),
counts AS (
    SELECT 'unit' AS scope, first_careunit AS careunit, mortality, count(*) AS n FROM labelled GROUP BY ALL
    UNION ALL SELECT 'all', NULL, mortality, count(*) FROM labelled GROUP BY mortality
)
SELECT *, n / sum(n) OVER (PARTITION BY scope, careunit) AS share FROM counts
"""
