-- uses: weighed_events
SELECT
    tenant_code, api_year, student_id, school_id, event_date, descriptor, namespace,
    attendance_code, is_mapped, weight::DOUBLE AS is_absent, excusal_status
FROM weighed_events
WHERE school_id IS NOT NULL
