"""Normalization of names, cities, emails and phone numbers. Nulls are preserved unless noted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted email format, and the placeholder for a missing city.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
UNKNOWN_CITY = "Unknown"


def title_case(text: Column | str) -> Column:
    """Trim spaces and capitalize each space-separated word."""
    return F.initcap(F.trim(text))


def normalize_email(email: Column | str) -> Column:
    """Trim spaces and convert to lowercase."""
    return F.lower(F.trim(email))


def digits_only(phone: Column | str) -> Column:
    """Remove all characters except the digits 0 to 9, which may leave an empty string."""
    return F.regexp_replace(phone, "[^0-9]+", "")


def city_or_unknown(city: Column) -> Column:
    """Replace a null or empty city with ``UNKNOWN_CITY``."""
    return F.when(city != "", city).otherwise(UNKNOWN_CITY)


def is_valid_stored_email(email: Column) -> Column:
    """Return whether a stored email has a valid format, allowing one trailing line break."""
    return email.rlike(f"^{EMAIL_PATTERN}$")


def is_valid_submitted_email(email: Column) -> Column:
    """Return whether a newly submitted email has a valid format, with no trailing characters."""
    return email.rlike(rf"^{EMAIL_PATTERN}\z")
