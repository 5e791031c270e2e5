-- The raw rows of all resources.
SELECT * FROM raw_attendance
UNION ALL SELECT * FROM raw_students
UNION ALL SELECT * FROM raw_teaching
UNION ALL SELECT * FROM raw_outcomes
UNION ALL SELECT * FROM raw_organizations
