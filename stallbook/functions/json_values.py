"""Extract typed values from parsed JSON.

Every function takes a VARIANT column in which SQL null represents a missing key. This distinguishes three cases
that `from_json` conflates: a missing key, an explicit JSON null, and a type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.schemas import UNKNOWN

PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'; 'absent' for a missing key."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), "absent")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def is_missing_or_null(value: Column) -> Column:
    """Check whether the key is missing or its value is JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Extract a JSON string unchanged. Other types yield null, because only strings can be cast to binary."""
    return value.try_cast("binary").cast("string")


def as_attribute(value: Column) -> Column:
    """Extract a string like `as_text`, defaulting to 'unknown' for a missing key. An explicit JSON null stays null."""
    return F.when(value.isNull(), UNKNOWN).otherwise(as_text(value))


def as_decimal(value: Column, sql_type: str) -> Column:
    """Cast a JSON number or plain decimal string to `sql_type`, rounding half away from zero; null on overflow."""
    text = value.try_cast("string")
    is_numeric = text.rlike(PLAIN_DECIMAL) | as_text(value).isNull()
    return F.when(is_numeric, text.try_cast(sql_type))


def as_date(value: Column) -> Column:
    """Parse a valid YYYY-MM-DD date, returning null for anything else."""
    text = value.try_cast("string")
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def as_type(value: Column, sql_type: str) -> Column:
    """Cast the value to a string, date, int or decimal type, returning null if the cast fails."""
    if sql_type == "string":
        return as_text(value)
    if sql_type == "date":
        return as_date(value)
    if sql_type == "int":
        return as_decimal(value, "decimal(10,0)").try_cast("int")
    return as_decimal(value, sql_type)
