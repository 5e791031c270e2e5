-- uses: staged_enrollments
SELECT
    tenant_code, api_year, student_id, school_id, entry_date,
    TRY_CAST(extension ->> '$.state.residentDistrictId' AS BIGINT) AS resident_district_id,
    TRY_CAST(
        regexp_extract(extension ->> '$.state.fte', '^[+-]?[0-9]+(\.[0-9]{1,2}0*)?$') AS DOUBLE
    ) AS fte,
    extension ->> '$.local.busRoute' AS bus_route,
    TRY_CAST(extension ->> '$.local.openEnrollment' AS BOOLEAN) AS is_open_enrollment
FROM staged_enrollments
