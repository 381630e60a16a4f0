"""DuckDB reference SQL for :mod:`wardlens.queries.ingest`."""

_IDS = "subject_id, hadm_id, stay_id"
_CHECKS = {
    "stay_without_patient": ("icustays", "ANTI JOIN patients USING (subject_id)"),
    "stay_without_admission": (
        "icustays",
        "ANTI JOIN admissions USING (subject_id, hadm_id)",
    ),
    "stay_without_label": ("icustays", f"ANTI JOIN label_death USING ({_IDS})"),
    "stay_missing_time": ("icustays", "WHERE intime IS NULL OR outtime IS NULL"),
    "stay_negative_length": ("icustays", "WHERE outtime < intime"),
    "label_without_stay": ("label_death", f"ANTI JOIN icustays USING ({_IDS})"),
    "label_repeated": (
        "label_death",
        f"QUALIFY row_number() OVER (PARTITION BY {_IDS}) > 1",
    ),
    "chart_without_stay": ("chartevents", f"ANTI JOIN icustays USING ({_IDS})"),
    "lab_without_admission": ("labevents", "ANTI JOIN admissions USING (hadm_id)"),
    "diagnosis_without_admission": (
        "diagnoses_icd",
        "ANTI JOIN admissions USING (hadm_id)",
    ),
}

INTEGRITY_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS check_name, (SELECT count(*) FROM {table}) AS n_checked, count(*) AS n_failed "
    f"FROM (SELECT 1 FROM {table} {violation_clause})"
    for name, (table, violation_clause) in _CHECKS.items()
)

_FEED_COLUMNS = [
    "subject_id",
    "hadm_id",
    "stay_id",
    "first_careunit",
    "last_careunit",
    "intime",
    "outtime",
]
_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(_FEED_COLUMNS)) + "$"
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
)


def _time(field: str) -> str:
    is_well_formed = f"regexp_full_match({field}, '{_TIMESTAMP_PATTERN}') AND NOT starts_with({field}, '0000')"
    return f"CASE WHEN {is_well_formed} THEN try_strptime({field}, '%Y-%m-%d %H:%M:%S') END"


PARSED_FEED_SQL = f"""
WITH split AS (
    SELECT line_no, CASE WHEN regexp_matches(raw_line, '{_LINE_PATTERN}') THEN list_transform(
        [{", ".join(f"regexp_extract(raw_line, '{_LINE_PATTERN}', {group + 1})" for group in range(len(_FEED_COLUMNS)))}],
        lambda field: if(starts_with(field, '"'), replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), field)
    ) END AS fields
    FROM stay_feed
),
rated AS (
    SELECT line_no,
           CASE WHEN fields IS NULL THEN 'bad_shape' WHEN fields = {_FEED_COLUMNS} THEN 'header'
                WHEN len(list_filter(fields[1:3], lambda id: regexp_full_match(id, '[0-9]{{1,18}}'))) < 3 THEN 'bad_id'
                ELSE 'ok' END AS status,
           if(status = 'ok', fields, NULL) AS f
    FROM split
)
SELECT line_no, status, f[1]::BIGINT AS subject_id, f[2]::BIGINT AS hadm_id, f[3]::BIGINT AS stay_id,
       nullif(f[4], '') AS first_careunit, nullif(f[5], '') AS last_careunit,
       {_time("f[6]")} AS intime, {_time("f[7]")} AS outtime,
       (epoch_us(outtime) - epoch_us(intime)) / 3600e6 AS los_hours
FROM rated
"""

MERGED_STAYS_SQL = f"""
WITH newest AS (
    SELECT * FROM ({PARSED_FEED_SQL}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY line_no DESC) = 1
)
SELECT {", ".join(_FEED_COLUMNS)}, if(stay_id IN (SELECT stay_id FROM icustays), 'updated', 'inserted') AS origin,
       line_no AS last_line_no
FROM newest
UNION ALL SELECT {", ".join(_FEED_COLUMNS)}, 'kept', NULL FROM icustays ANTI JOIN newest USING (stay_id)
"""
