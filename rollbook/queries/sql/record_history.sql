WITH changes AS (
    SELECT *, TRY_CAST(v AS JSON) AS doc, doc ->> '$.id' AS record_id
    FROM (SELECT *, false AS deleted FROM raw_students UNION ALL SELECT *, true FROM raw_deletes)
    WHERE name = 'studentSchoolAssociations' AND json_type(doc, '$.id') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY tenant_code, api_year, record_id, pull_timestamp
        ORDER BY deleted DESC, filename DESC, file_row_number DESC
    ) = 1
),
states AS (
    SELECT
        tenant_code, api_year, record_id, pull_timestamp, deleted,
        doc ->> '$.studentReference.studentUniqueId' AS student_id,
        TRY_CAST(doc ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
        TRY_CAST(doc ->> '$.entryDate' AS DATE) AS entry_date,
        TRY_CAST(doc ->> '$.exitWithdrawDate' AS DATE) AS exit_date,
        regexp_replace(doc ->> '$.exitWithdrawTypeDescriptor', '^uri://[^#]*#', '')
            AS withdraw_code,
        json_array(deleted, student_id, school_id, entry_date, exit_date, withdraw_code) AS state
    FROM changes
),
runs AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY tenant_code, api_year, record_id ORDER BY pull_timestamp
    )
)
SELECT
    tenant_code, api_year, record_id,
    count(*) FILTER (NOT deleted) OVER timeline AS version_number,
    student_id, school_id, entry_date, exit_date, withdraw_code,
    pull_timestamp AS valid_from,
    lead(pull_timestamp) OVER timeline AS valid_to
FROM runs
WINDOW timeline AS (PARTITION BY tenant_code, api_year, record_id ORDER BY pull_timestamp)
QUALIFY NOT deleted
