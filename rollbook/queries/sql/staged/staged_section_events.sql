-- uses: current_attendance
SELECT
    tenant_code, api_year, pulled,
    doc ->> '$.studentReference.studentUniqueId' AS student_id,
    doc ->> '$.sectionReference.sectionIdentifier' AS section_id,
    TRY_CAST(doc ->> '$.eventDate' AS DATE) AS event_date,
    doc ->> '$.attendanceEventCategoryDescriptor' AS descriptor
FROM current_attendance
WHERE name = 'studentSectionAttendanceEvents'
    AND student_id IS NOT NULL AND section_id IS NOT NULL
    AND event_date IS NOT NULL
    AND descriptor IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tenant_code, api_year, student_id, section_id, event_date, descriptor
    ORDER BY pulled DESC
) = 1
