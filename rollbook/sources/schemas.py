"""Input table schemas, declared explicitly to avoid a schema inference job for each table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# The schema of every raw table: source metadata, plus the document payload in ``v``.
ENVELOPE_SCHEMA = _build_schema(
    filename=StringType(),
    file_row_number=LongType(),
    tenant_code=StringType(),
    api_year=IntegerType(),
    pull_date=DateType(),
    pull_timestamp=TimestampType(),
    name=StringType(),
    ods_version=StringType(),
    data_model_version=StringType(),
    v=StringType(),
)

# The raw store adds the change version of pulled rows and the rejection reason of quarantined rows.
STORED_ENVELOPE_SCHEMA = _build_schema(
    *ENVELOPE_SCHEMA, change_version=LongType(), reason=StringType()
)

ENDPOINTS_SCHEMA = _build_schema(
    name=StringType(),
    namespace=StringType(),
    enabled=BooleanType(),
    page_size=IntegerType(),
    fetch_deletes=BooleanType(),
    is_required=BooleanType(),
    domain=StringType(),
    program_family=StringType(),
    description=StringType(),
)

RULE_LINES_SCHEMA = _build_schema(
    rule_table=StringType(), line_number=IntegerType(), line=StringType()
)

LANDED_FILES_SCHEMA = _build_schema(
    filename=StringType(), landed_at=TimestampType(), body=StringType()
)

API_CHANGES_SCHEMA = _build_schema(
    change_version=LongType(),
    tenant_code=StringType(),
    api_year=IntegerType(),
    name=StringType(),
    is_delete=BooleanType(),
    changed_at=TimestampType(),
    v=StringType(),
)

LOAD_LOG_SCHEMA = _build_schema(
    run_id=LongType(),
    tenant_code=StringType(),
    api_year=IntegerType(),
    name=StringType(),
    is_delete=BooleanType(),
    started_at=TimestampType(),
    finished_at=TimestampType(),
    status=StringType(),
    max_version=LongType(),
    message=StringType(),
)
