"""Field and natural key definitions for each staged resource.

These are defaults. A deployment can override or add entries through ``Settings.resources``.
"""

from dataclasses import dataclass

from rollbook.functions.payload import Field


@dataclass(frozen=True)
class Resource:
    """The natural key and fields to extract from one endpoint's documents.

    ``export`` names the table that contains the resource in a directory of grouped Parquet exports.
    """

    name: str
    key: tuple[Field, ...]
    fields: tuple[Field, ...] = ()
    export: str | None = None

    @property
    def key_columns(self) -> list[str]:
        return [field.name for field in self.key]

    @property
    def all_fields(self) -> tuple[Field, ...]:
        return (*self.key, *self.fields)


# Program family -> the resource that records participation in it.
PROGRAM_FAMILIES = {
    "special_ed": "studentSpecialEducationProgramAssociations",
    "homeless": "studentHomelessProgramAssociations",
    "language_instruction": "studentLanguageInstructionProgramAssociations",
    "title_i": "studentTitleIPartAProgramAssociations",
    "migrant_education": "studentMigrantEducationProgramAssociations",
    "cte": "studentCTEProgramAssociations",
    "food_service": "studentSchoolFoodServiceProgramAssociations",
}


def _list(name: str, path: str, *fields: Field) -> Field:
    return Field(name, path, "list", fields)


_STUDENT = Field("student_id", "studentReference.studentUniqueId")
_SCHOOL = Field("school_id", "schoolReference.schoolId", "bigint")
_ORG = Field(
    "org_id", "educationOrganizationReference.educationOrganizationId", "bigint"
)
_STAFF = Field("staff_id", "staffReference.staffUniqueId")
_SECTION = Field("section_id", "sectionReference.sectionIdentifier")
_COURSE = Field("course_code", "courseReference.courseCode")
_INCIDENT = Field("incident_id", "incidentReference.incidentIdentifier")

_BEGIN = Field("begin_date", "beginDate", "date")
_END = Field("end_date", "endDate", "date")
_NAME_FIELDS = (Field("first_name", "firstName"), Field("last_name", "lastSurname"))
_SUBJECT = Field("subject_descriptor", "academicSubjectDescriptor")
_SESSION = Field("session_name", "sessionName")
_LOCAL_COURSE = Field("local_course_code", "localCourseCode")
_CLASS_PERIOD = Field("class_period_name", "classPeriodName")
_GRADING_PERIOD = Field("period_sequence", "periodSequence", "bigint")
_CALENDAR = Field("calendar_code", "calendarCode")
_PROGRAM = Field("program_name", "programName")
_PLAN = Field("plan_name", "graduationPlanName")
_NETWORK = Field("network_id", "networkId", "bigint")
_LEA = Field("lea_id", "localEducationAgencyId", "bigint")
_SEA = Field("sea_id", "stateEducationAgencyId", "bigint")
_PARENT = Field("contact_id", "parentUniqueId")
_CONTACT = Field("contact_id", "contactUniqueId")
_TYPE = Field("type_descriptor", "typeDescriptor")
_TERM_FIELDS = (
    Field("school_year", "schoolYear", "bigint"),
    Field("term_sequence", "termSequence", "bigint"),
)
_EVENT_FIELDS = (
    Field("event_date", "eventDate", "date"),
    Field("descriptor", "attendanceEventCategoryDescriptor"),
)
_ASSESSMENT_FIELDS = (
    Field("assessment_identifier", "assessmentIdentifier"),
    Field("namespace", "namespace"),
)
_SCORES = _list(
    "scores",
    "scoreResults",
    Field("score_name", "scoreName"),
    Field("result", "result"),
)
_IDENTIFIERS = _list(
    "identifiers",
    "identificationCodes",
    Field("system_descriptor", "systemDescriptor"),
    Field("identifier", "identificationCode"),
)
_ADULT_FIELDS = (
    *_NAME_FIELDS,
    _list("emails", "electronicMails", _TYPE, Field("address", "address")),
    _list("phones", "telephones", _TYPE, Field("number", "number")),
)
_CONTACT_ASSOCIATION_FIELDS = (
    Field("relation_descriptor", "relationDescriptor"),
    Field("is_primary", "primaryContactStatus", "boolean"),
    Field("lives_with", "livesWith", "boolean"),
)
_PROGRAM_ASSOCIATION_KEY = (_STUDENT, _PROGRAM, _BEGIN)

# Each group maps resource name -> (key fields, non-key fields).
_ATTENDANCE_RESOURCES = {
    "studentSchoolAttendanceEvents": (
        (_STUDENT, _SCHOOL, *_EVENT_FIELDS),
        (Field("event_reason", "attendanceEventReason"),),
    ),
    "studentSectionAttendanceEvents": ((_STUDENT, _SECTION, *_EVENT_FIELDS), ()),
}

_STUDENT_RESOURCES = {
    "students": (
        (Field("student_id", "studentUniqueId"),),
        (
            *_NAME_FIELDS,
            Field(
                "birth_date", "birthDate", "date", fallbacks=("birthData.birthDate",)
            ),
        ),
    ),
    "studentEducationOrganizationAssociations": (
        (_STUDENT, _ORG),
        (
            Field("sex_descriptor", "sexDescriptor"),
            Field("is_hispanic", "hispanicLatinoEthnicity", "boolean"),
            Field("lep_descriptor", "limitedEnglishProficiencyDescriptor"),
            _list("races", "races"),
            _list("characteristics", "characteristics"),
            _list(
                "indicators",
                "indicators",
                Field("indicator_name", "indicatorName"),
                Field("indicator", "indicator"),
            ),
            _IDENTIFIERS,
            _list(
                "addresses",
                "addresses",
                Field("type_descriptor", "addressTypeDescriptor"),
                Field("street", "street"),
                Field("city", "city"),
                Field("postal_code", "postalCode"),
            ),
        ),
    ),
    "studentSchoolAssociations": (
        (_STUDENT, _SCHOOL, Field("entry_date", "entryDate", "date")),
        (
            Field("exit_date", "exitWithdrawDate", "date"),
            Field("exit_descriptor", "exitWithdrawTypeDescriptor"),
            Field("grade_descriptor", "entryGradeLevelDescriptor"),
            _PLAN,
        ),
    ),
    "parents": ((_PARENT,), _ADULT_FIELDS),
    "contacts": ((_CONTACT,), _ADULT_FIELDS),
    "studentParentAssociations": ((_STUDENT, _PARENT), _CONTACT_ASSOCIATION_FIELDS),
    "studentContactAssociations": ((_STUDENT, _CONTACT), _CONTACT_ASSOCIATION_FIELDS),
    "studentProgramAssociations": (_PROGRAM_ASSOCIATION_KEY, (_END,)),
    **{name: (_PROGRAM_ASSOCIATION_KEY, (_END,)) for name in PROGRAM_FAMILIES.values()},
    PROGRAM_FAMILIES["special_ed"]: (
        _PROGRAM_ASSOCIATION_KEY,
        (
            _END,
            Field("iep_begin_date", "iepBeginDate", "date"),
            Field("iep_end_date", "iepEndDate", "date"),
        ),
    ),
}

_TEACHING_RESOURCES = {
    "courseOfferings": ((_LOCAL_COURSE, _SCHOOL, _SESSION), (_COURSE,)),
    "sections": (
        (Field("section_id", "sectionIdentifier"),),
        (_LOCAL_COURSE, _SCHOOL, _SESSION, _CLASS_PERIOD),
    ),
    "studentSectionAssociations": ((_STUDENT, _SECTION, _BEGIN), (_END,)),
    "staffSectionAssociations": ((_STAFF, _SECTION), ()),
    "staffs": ((Field("staff_id", "staffUniqueId"),), (*_NAME_FIELDS, _IDENTIFIERS)),
    "staffSchoolAssociations": ((_STAFF, _SCHOOL), ()),
    "staffEducationOrganizationAssignmentAssociations": (
        (_STAFF, _ORG, _BEGIN),
        (_END, Field("classification_descriptor", "staffClassificationDescriptor")),
    ),
    "staffEducationOrganizationEmploymentAssociations": (
        (_STAFF, _ORG, Field("hire_date", "hireDate", "date")),
        (_END,),
    ),
}

_OUTCOME_RESOURCES = {
    "grades": (
        (_STUDENT, _SECTION, _GRADING_PERIOD),
        (Field("letter", "letterGradeEarned"),),
    ),
    "studentAcademicRecords": ((_STUDENT, *_TERM_FIELDS), ()),
    "courseTranscripts": (
        (_STUDENT, _COURSE, *_TERM_FIELDS),
        (
            Field("letter", "finalLetterGradeEarned"),
            Field("attempted_credits", "attemptedCredits", "decimal"),
            Field("earned_credits", "earnedCredits", "decimal"),
        ),
    ),
    "disciplineIncidents": (
        (Field("incident_id", "incidentIdentifier"),),
        (
            _SCHOOL,
            Field("incident_date", "incidentDate", "date"),
            Field("incident_description", "incidentDescription"),
        ),
    ),
    "studentDisciplineIncidentAssociations": (
        (_STUDENT, _INCIDENT),
        (_list("roles", "roles"), _list("behaviors", "behaviors")),
    ),
    "disciplineActions": (
        (Field("action_id", "disciplineActionIdentifier"), _STUDENT),
        (
            _SCHOOL,
            _INCIDENT,
            Field("discipline_date", "disciplineDate", "date"),
            Field("length_in_days", "lengthInDays", "decimal"),
            _list("disciplines", "disciplines"),
        ),
    ),
    "studentAssessments": (
        (Field("result_id", "studentAssessmentIdentifier"),),
        (
            _STUDENT,
            *_ASSESSMENT_FIELDS,
            Field("administration_date", "administrationDate", "date"),
            _SCORES,
            _list(
                "objectives",
                "objectives",
                Field("objective_code", "identificationCode"),
                _SCORES,
            ),
        ),
    ),
}

_ORGANIZATION_RESOURCES = {
    "stateEducationAgencies": ((_SEA,), (Field("sea_name", "nameOfInstitution"),)),
    "localEducationAgencies": ((_LEA,), (Field("lea_name", "nameOfInstitution"), _SEA)),
    "schools": (
        (Field("school_id", "schoolId", "bigint"),),
        (Field("school_name", "nameOfInstitution"), _LEA, _IDENTIFIERS),
    ),
    "educationOrganizationNetworks": (
        (_NETWORK,),
        (
            Field("network_name", "nameOfInstitution"),
            Field("purpose_descriptor", "networkPurposeDescriptor"),
        ),
    ),
    "educationOrganizationNetworkAssociations": ((_NETWORK, _ORG), (_BEGIN, _END)),
    "calendars": ((_SCHOOL, _CALENDAR), ()),
    "calendarDates": (
        (_SCHOOL, _CALENDAR, Field("calendar_date", "date", "date")),
        (_list("calendar_events", "calendarEvents"),),
    ),
    "classPeriods": ((_SCHOOL, _CLASS_PERIOD), ()),
    "sessions": ((_SCHOOL, _SESSION), (_BEGIN, _END)),
    "gradingPeriods": ((_SCHOOL, _GRADING_PERIOD), (_BEGIN, _END)),
    "programs": ((_PROGRAM,), ()),
    "courses": (
        (Field("course_code", "courseCode"),),
        (
            Field("course_title", "courseTitle"),
            _SUBJECT,
            _list("characteristics", "levelCharacteristics"),
            _IDENTIFIERS,
        ),
    ),
    "assessments": (_ASSESSMENT_FIELDS, (_SUBJECT,)),
    "learningStandards": (
        (Field("standard_id", "learningStandardId"),),
        (
            Field("parent_id", "parentLearningStandardId"),
            Field("description", "description"),
        ),
    ),
    "graduationPlans": (
        (_PLAN,),
        (
            Field("required_credits", "totalRequiredCredits", "decimal"),
            _list(
                "subject_credits",
                "creditsBySubjects",
                _SUBJECT,
                Field("credits", "credits", "decimal"),
            ),
        ),
    ),
}

_UNEXPORTED_RESOURCES = {
    "bellSchedules": ((_SCHOOL, Field("bell_schedule_name", "bellScheduleName")), ()),
    "locations": (
        (_SCHOOL, Field("classroom_code", "classroomIdentificationCode")),
        (),
    ),
}

_RESOURCES_BY_EXPORT = {
    "raw_attendance": _ATTENDANCE_RESOURCES,
    "raw_students": _STUDENT_RESOURCES,
    "raw_teaching": _TEACHING_RESOURCES,
    "raw_outcomes": _OUTCOME_RESOURCES,
    "raw_organizations": _ORGANIZATION_RESOURCES,
    None: _UNEXPORTED_RESOURCES,
}

EXPORTS = tuple(export for export in _RESOURCES_BY_EXPORT if export)

RESOURCES = {
    name: Resource(name, key, fields, export)
    for export, group in _RESOURCES_BY_EXPORT.items()
    for name, (key, fields) in group.items()
}
