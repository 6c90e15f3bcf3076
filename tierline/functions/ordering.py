"""Order-preserving string sort keys, for non-JVM code that must match Spark's ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def encode_sort_key(schema: StructType) -> Column:
    """Encode the columns as a space-free ASCII key that sorts like their struct, nulls first."""
    encoded_fields = [
        F.concat(F.lit("1"), _encode_sort_field(field)) for field in schema
    ]
    return F.concat(*[F.coalesce(value, F.lit("0")) for value in encoded_fields])


def _encode_sort_field(field: StructField) -> Column:
    value = F.col(field.name)
    match field.dataType:
        case StringType():
            # The terminator sorts below all hex digits, so a prefix sorts before longer strings.
            return F.concat(F.hex(value), F.lit("."))
        case TimestampType():
            value = F.unix_micros(value)
        case DateType():
            value = F.unix_date(value)
        case DecimalType(scale=scale):
            value = value * 10**scale
        case IntegralType():
            pass
        case unsupported_type:
            raise TypeError(
                f"{field.name} has the type {unsupported_type}, which has no sortable text"
            )
    return F.lpad(F.hex(value.cast("bigint").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
