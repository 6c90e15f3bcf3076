"""Strict parsing of JSON request bodies.

``from_json`` alone is too lenient for validation: it coerces the number 7 to the string "7", treats
an explicit null as a missing field, and ignores trailing content after the first value. Each scalar
is therefore first rewritten as a type-tagged string: ``"Ann"`` as ``":Ann"``, ``7.50`` as
``"7.50:"`` and ``null`` as ``"null:"``. This also preserves the full precision of numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An unterminated string matches to the end of the body, so nothing inside it is rewritten.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SCALAR_PATTERN = rf"(?s){_STRING_PATTERN}|(?<![0-9])({_NUMBER_PATTERN}|null)(?!\s*+:)"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def with_json_fields(
    df: DataFrame, column: str, field_names: Sequence[str]
) -> DataFrame:
    """Add a ``fields`` struct, which is null unless ``column`` is exactly one valid JSON object.

    The struct has a type-tagged value for each of ``field_names``; read them with the functions
    below. For duplicate keys, the last value is used.
    """
    tagged_json = F.regexp_replace(column, _SCALAR_PATTERN, '"$2:$1"')
    # The sentinel object is parsed as the second item only if the body is one complete value.
    wrapped_json = F.concat(F.lit('{"items":['), tagged_json, F.lit(',{"end":true}]}'))
    fields_ddl = "".join(f"`:{name}` string, " for name in field_names)
    schema = f"items array<struct<{fields_ddl}end boolean>>, unread string"
    is_object = F.expr(
        "_json.unread IS NULL AND get(_json.items, 0) IS NOT NULL AND get(_json.items, 1).end"
    )
    fields = F.struct(
        *[F.expr(f"get(_json.items, 0).`:{name}` AS `{name}`") for name in field_names]
    )
    # The explode blocks predicate pushdown, which would otherwise parse the body repeatedly.
    parsed_df = df.withColumn(
        "_json",
        F.explode(F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))),
    )
    return parsed_df.withColumn("fields", F.when(is_object, fields)).drop("_json")


def is_present(field: Column) -> Column:
    """Return whether the body contains the field, even as an explicit null."""
    return field.isNotNull()


def is_absent_or_null(field: Column) -> Column:
    """Return whether the field is absent or null."""
    return field.isNull() | (field == "null:")


def json_string(field: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other type."""
    return F.when(field.startswith(":"), F.substr(field, F.lit(2)))


def json_decimal(field: Column, decimal_type: str) -> Column:
    """Parse a positive number or numeric string, rounding half up; null if invalid or too large."""
    number_text = F.btrim(field, F.lit(":"))
    is_numeric = field.rlike(rf"^(?::[0-9]++(?:\.[0-9]++)?|{_NUMBER_PATTERN}:)\z")
    # Range-check as a double first to avoid evaluating an exponent such as e-999999999 exactly.
    is_in_range = number_text.try_cast("double").between(1e-40, 1e40)
    return F.when(is_numeric & is_in_range, number_text).try_cast(decimal_type)


def json_positive_int(field: Column) -> Column:
    """Parse a positive integer such as ``20``, ``2e1`` or ``"20.0"``; null if not a valid int."""
    rounded = json_decimal(field, "decimal(10,0)").try_cast("int")
    mantissa_digits = F.regexp_replace(field, "[eE].*|[.:]", "")
    # Rounding was lossless if the significant digits are unchanged.
    return F.when(
        F.btrim(mantissa_digits, F.lit("0")) == F.btrim(rounded, F.lit("0")), rounded
    )


def json_date(field: Column) -> Column:
    """Parse a valid date in strict yyyy-mm-dd format; null for anything else."""
    is_iso = field.rlike(r"^:(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(is_iso, json_string(field)).try_cast("date")
