"""Schemas for employee records, export lines and the change feed."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def varchar_to_string(schema: StructType) -> StructType:
    """Replace VARCHAR types with STRING so that values over the length limit can be audited."""
    return StructType(
        [
            (
                StructField(field.name, StringType())
                if isinstance(field.dataType, VarcharType)
                else field
            )
            for field in schema
        ]
    )


# The fifteen employee columns in export order: CSV header -> declared database type.
_EMPLOYEE_FIELDS = {
    "Employee_ID": VarcharType(10),
    "Full_Name": VarcharType(100),
    "Age": IntegerType(),
    "Date_of_Birth": DateType(),
    "Gender": VarcharType(10),
    "Email": VarcharType(100),
    "Phone": VarcharType(20),
    "Department": VarcharType(50),
    "Job_Role": VarcharType(80),
    "Join_Date": DateType(),
    "Salary": DecimalType(12, 2),
    "Employment_Status": VarcharType(20),
    "Manager_ID": VarcharType(10),
    "PAN_Number": VarcharType(20),
    "Contract_Expiry": DateType(),
}

EXPORT_HEADINGS = tuple(_EMPLOYEE_FIELDS)
DECLARED_EMPLOYEE_SCHEMA = struct_of(
    **{header.lower(): data_type for header, data_type in _EMPLOYEE_FIELDS.items()}
)
EMPLOYEE_SCHEMA = varchar_to_string(DECLARED_EMPLOYEE_SCHEMA)
EMPLOYEE_COLUMNS = tuple(EMPLOYEE_SCHEMA.names)
REQUIRED_COLUMNS = ("employee_id", "full_name")

LINE_SCHEMA = struct_of(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)
LINE_COLUMNS = tuple(LINE_SCHEMA.names)

_CHANGE_METADATA_SCHEMA = struct_of(
    change_id=LongType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    change_kind=StringType(),
)
CHANGE_SCHEMA = StructType([*_CHANGE_METADATA_SCHEMA, *EMPLOYEE_SCHEMA])
