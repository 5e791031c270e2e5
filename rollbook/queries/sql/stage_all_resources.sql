-- uses: resource_rows, current_attendance, current_students, current_teaching, current_outcomes
-- uses: current_organizations
WITH natural_keys(name, fields) AS (
    VALUES
        ('studentSchoolAttendanceEvents', 'student school eventDate category'),
        ('studentSectionAttendanceEvents', 'student section eventDate category'),
        ('students', 'studentUniqueId'),
        ('studentEducationOrganizationAssociations', 'student org'),
        ('studentSchoolAssociations', 'student school entryDate'),
        ('parents', 'parentUniqueId'),
        ('contacts', 'contactUniqueId'),
        ('studentParentAssociations', 'student parentUniqueId'),
        ('studentContactAssociations', 'student contactUniqueId'),
        ('studentProgramAssociations', 'student programName beginDate'),
        ('studentSpecialEducationProgramAssociations', 'student programName beginDate'),
        ('studentHomelessProgramAssociations', 'student programName beginDate'),
        ('studentLanguageInstructionProgramAssociations', 'student programName beginDate'),
        ('studentTitleIPartAProgramAssociations', 'student programName beginDate'),
        ('studentMigrantEducationProgramAssociations', 'student programName beginDate'),
        ('studentCTEProgramAssociations', 'student programName beginDate'),
        ('studentSchoolFoodServiceProgramAssociations', 'student programName beginDate'),
        ('courseOfferings', 'localCourseCode school sessionName'),
        ('sections', 'sectionIdentifier'),
        ('studentSectionAssociations', 'student section beginDate'),
        ('staffSectionAssociations', 'staff section'),
        ('staffs', 'staffUniqueId'),
        ('staffSchoolAssociations', 'staff school'),
        ('staffEducationOrganizationAssignmentAssociations', 'staff org beginDate'),
        ('staffEducationOrganizationEmploymentAssociations', 'staff org hireDate'),
        ('grades', 'student section periodSequence'),
        ('studentAcademicRecords', 'student schoolYear termSequence'),
        ('courseTranscripts', 'student course schoolYear termSequence'),
        ('disciplineIncidents', 'incidentIdentifier'),
        ('studentDisciplineIncidentAssociations', 'student incident'),
        ('disciplineActions', 'disciplineActionIdentifier student'),
        ('studentAssessments', 'studentAssessmentIdentifier'),
        ('stateEducationAgencies', 'stateEducationAgencyId'),
        ('localEducationAgencies', 'localEducationAgencyId'),
        ('schools', 'schoolId'),
        ('educationOrganizationNetworks', 'networkId'),
        ('educationOrganizationNetworkAssociations', 'networkId org'),
        ('calendars', 'school calendarCode'),
        ('calendarDates', 'school calendarCode date'),
        ('classPeriods', 'school classPeriodName'),
        ('sessions', 'school sessionName'),
        ('gradingPeriods', 'school periodSequence'),
        ('programs', 'programName'),
        ('courses', 'courseCode'),
        ('assessments', 'assessmentIdentifier namespace'),
        ('learningStandards', 'learningStandardId'),
        ('graduationPlans', 'graduationPlanName')
),
shorthands(field, path) AS (
    VALUES
        ('student', 'studentReference.studentUniqueId'),
        ('school', 'schoolReference.schoolId'),
        ('org', 'educationOrganizationReference.educationOrganizationId'),
        ('staff', 'staffReference.staffUniqueId'),
        ('section', 'sectionReference.sectionIdentifier'),
        ('course', 'courseReference.courseCode'),
        ('incident', 'incidentReference.incidentIdentifier'),
        ('category', 'attendanceEventCategoryDescriptor')
),
key_paths AS (
    SELECT name, '$.' || coalesce(path, field) AS path
    FROM (SELECT name, unnest(string_split(fields, ' ')) AS field FROM natural_keys)
    LEFT JOIN shorthands USING (field)
),
current_keys AS (
    SELECT
        tenant_code, api_year, name, record_id,
        list(
            CASE
                WHEN path ILIKE '%date' THEN TRY_CAST(doc ->> path AS DATE)::VARCHAR
                WHEN path SIMILAR TO '.*(Sequence|Year|(school|network|Agency|Organization)Id)'
                    THEN TRY_CAST(doc ->> path AS BIGINT)::VARCHAR
                ELSE doc ->> path
            END
            ORDER BY path
        ) AS key_values
    FROM (
        SELECT * FROM current_attendance
        UNION ALL SELECT * FROM current_students
        UNION ALL SELECT * FROM current_teaching
        UNION ALL SELECT * FROM current_outcomes
        UNION ALL SELECT * FROM current_organizations
    )
    JOIN key_paths USING (name)
    GROUP BY ALL
),
staged AS (
    SELECT
        tenant_code, api_year, name,
        count(*) AS live,
        count(*) FILTER (list_count(key_values) < len(key_values)) AS keyless,
        count(DISTINCT key_values) FILTER (list_count(key_values) = len(key_values)) AS unique_keys
    FROM current_keys
    GROUP BY ALL
),
raw AS (
    SELECT
        tenant_code, api_year, name,
        count(*) AS raw_rows,
        count(DISTINCT TRY_CAST(v AS JSON) ->> '$.id') AS records
    FROM resource_rows SEMI JOIN natural_keys USING (name)
    GROUP BY ALL
)
SELECT
    raw.*,
    coalesce(live, 0) AS current_records,
    coalesce(keyless, 0) AS keyless_records,
    coalesce(unique_keys, 0) AS staged_rows
FROM raw LEFT JOIN staged USING (tenant_code, api_year, name)
