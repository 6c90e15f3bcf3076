"""Bulk lookups of operational records by ID or email, and pagination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.scale.ranking import number_rows

PAGE_SIZE = 100


def customers_by_id(ids: DataFrame, customers: DataFrame) -> DataFrame:
    """Look up each distinct ``customer_id``, with a ``found`` flag indicating a match."""
    requested_ids = ids.select("customer_id").dropna().distinct()
    flagged_customers = customers.select(F.lit(True).alias("found"), "*")
    return requested_ids.join(flagged_customers, "customer_id", "left").fillna(
        {"found": False}
    )


def customers_by_email(emails: DataFrame, customers: DataFrame) -> DataFrame:
    """Look up each distinct ``email``, returning its match count and the lowest-ID customer."""
    per_email = customers.groupBy("email").agg(
        F.count("*").alias("holders"),
        F.min(F.struct("customer_id", "name")).alias("first"),
    )
    requested_emails = emails.select("email").distinct().dropna()
    joined = requested_emails.join(per_email, "email", "left").fillna({"holders": 0})
    return joined.select("email", "holders", "first.customer_id", "first.name")


def get_page(
    df: DataFrame, key: str, skip: int = 0, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return one page in key order. For large offsets, store and filter the ``paginate`` output."""
    return df.orderBy(key).offset(skip).limit(limit)


def paginate(df: DataFrame, key: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add zero-based ``page_no`` and ``row_offset`` columns, ordered by the unique numeric ``key``."""
    numbered = number_rows(df, F.col(key), {"_number": F.lit(True)})
    return numbered.select(
        F.expr(f"(_number - 1) div {page_size:d}").alias("page_no"),
        (F.col("_number") - 1).alias("row_offset"),
        *df.columns,
    )
