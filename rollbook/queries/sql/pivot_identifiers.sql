-- uses: profiles, staged_staff, staged_schools, staged_courses, rules
WITH entities(tenant_code, api_year, entity, entity_id, identifiers, rule_table) AS (
    SELECT tenant_code, api_year, 'student', student_id, identifiers, 'id_types_student'
    FROM profiles
    UNION ALL
    SELECT tenant_code, api_year, 'staff', staff_id, identifiers, 'id_types_staff'
    FROM staged_staff
    UNION ALL
    SELECT tenant_code, api_year, 'school', school_id::VARCHAR, identifiers, 'id_types_ed_org'
    FROM staged_schools
    UNION ALL
    SELECT tenant_code, api_year, 'course', course_code, identifiers, 'id_types_course'
    FROM staged_courses
),
entries AS (
    SELECT
        *,
        regexp_replace(entry ->> '$.systemDescriptor', '^uri://[^#]*#', '') AS system,
        entry ->> '$.identificationCode' AS identifier
    FROM (SELECT *, unnest(list_append(identifiers, NULL)) AS entry FROM entities)
)
SELECT
    tenant_code, api_year, entity, entity_id,
    max(identifier) FILTER (r.cells[2] = 'state_student_id') AS state_student_id,
    max(identifier) FILTER (r.cells[2] = 'district_student_id') AS district_student_id,
    max(identifier) FILTER (r.cells[2] = 'local_student_id') AS local_student_id,
    max(identifier) FILTER (r.cells[2] = 'state_staff_id') AS state_staff_id,
    max(identifier) FILTER (r.cells[2] = 'district_staff_id') AS district_staff_id,
    max(identifier) FILTER (r.cells[2] = 'local_staff_id') AS local_staff_id,
    max(identifier) FILTER (r.cells[2] = 'state') AS state,
    max(identifier) FILTER (r.cells[2] = 'local') AS local,
    max(identifier) FILTER (r.cells[2] = 'nces') AS nces,
    max(identifier) FILTER (r.cells[2] = 'school_course_code') AS school_course_code,
    max(identifier) FILTER (r.cells[2] = 'state_course_code') AS state_course_code
FROM entries e LEFT JOIN rules r ON r.rule_table = e.rule_table AND r.cells[1] = e.system
GROUP BY ALL
