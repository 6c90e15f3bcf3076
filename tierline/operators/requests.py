"""Per-request checks for queued requests: authentication, authorization and body validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions import json_fields as json
from tierline.functions.rules import all_violations
from tierline.functions.text import is_valid_submitted_email
from tierline.operators.quality import MAX_LENGTHS
from tierline.scale.joins import join_dimension

# Request outcomes are HTTP status codes.
OK, CREATED = 200, 201
BAD_REQUEST = 400
UNAUTHORIZED = 401
FORBIDDEN = 403
NOT_FOUND = 404
CONFLICT = 409
INVALID = 422

WRITER_ROLES = ("admin", "data_engineer")
AUDIT_READER_ROLES = ("admin",)

CUSTOMER_FIELDS = ("name", "email", "phone", "city")
ORDER_FIELDS = ("product_name", "quantity", "amount", "order_date")


def is_login() -> Column:
    """Whether a request is a login attempt."""
    return F.expr("resource = 'auth'")


def is_customer_insert() -> Column:
    """Whether a request creates a customer."""
    return F.expr("method = 'POST' AND resource = 'customers'")


def is_customer_patch() -> Column:
    """Whether a request partially updates a customer."""
    return F.expr("method = 'PUT' AND resource = 'customers'")


def is_order_insert() -> Column:
    """Whether a request creates an order."""
    return F.expr("method = 'POST' AND resource = 'orders'")


def is_write() -> Column:
    """Whether a request is a customer insert, a customer patch or an order insert."""
    return is_customer_insert() | is_customer_patch() | is_order_insert()


def authorize(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate requests and add the user's ``role`` and a ``status_code`` of 200, 401 or 403."""
    accounts = users.select("username", "role", F.lit(True).alias("_is_known"))
    role = F.col("role")
    is_known_user = F.isnotnull("_is_known")
    status = (
        F.when(is_login() & is_known_user & F.col("password_ok"), OK)
        .when(is_login() | ~is_known_user, UNAUTHORIZED)
        .when(
            (F.col("resource") == "audit") & ~role.isin(*AUDIT_READER_ROLES), FORBIDDEN
        )
        .when((F.col("method") != "GET") & ~role.isin(*WRITER_ROLES), FORBIDDEN)
        .otherwise(OK)
    )
    with_roles = join_dimension(
        requests.distinct(), accounts, "username", profile=requests
    )
    return with_roles.select(*requests.columns, "role", status.alias("status_code"))


def validate_customers(requests: DataFrame) -> DataFrame:
    """Replace each customer request body with parsed fields, ``sent`` flags and ``violations``.

    An insert requires a name and an email. A patch may omit them, but cannot clear them.
    """
    fields = {name: F.col("fields")[name] for name in CUSTOMER_FIELDS}
    values = {name: json.json_string(field) for name, field in fields.items()}

    def has_valid_length(name: str, min_length: int = 0) -> Column:
        return F.length(values[name]).between(min_length, MAX_LENGTHS[name])

    def is_omitted_from_patch(name: str) -> Column:
        return (F.col("method") == "PUT") & ~json.is_present(fields[name])

    rules = {
        "name": is_omitted_from_patch("name") | has_valid_length("name", min_length=1),
        "email": is_omitted_from_patch("email")
        | (has_valid_length("email") & is_valid_submitted_email(values["email"])),
        "phone": json.is_absent_or_null(fields["phone"]) | has_valid_length("phone"),
        "city": json.is_absent_or_null(fields["city"]) | has_valid_length("city"),
    }
    sent_flags = F.struct(
        *[json.is_present(field).alias(name) for name, field in fields.items()]
    )
    return (
        json.with_json_fields(requests, "body", CUSTOMER_FIELDS)
        .withColumns({**values, "sent": sent_flags, "violations": _violations(rules)})
        .drop("body", "fields")
    )


def validate_orders(requests: DataFrame) -> DataFrame:
    """Replace each order request body with ``violations`` and typed fields (null if invalid)."""
    fields = F.col("fields")
    values = {
        "product_name": json.json_string(fields["product_name"]),
        "quantity": json.json_positive_int(fields["quantity"]),
        "amount": json.json_decimal(fields["amount"], "decimal(12,2)"),
        "order_date": json.json_date(fields["order_date"]),
    }
    rules = {
        "customer_id": F.isnotnull("customer_id"),
        "product_name": F.length("product_name").between(
            1, MAX_LENGTHS["product_name"]
        ),
        "quantity": F.col("quantity") > 0,
        "amount": F.col("amount") > 0,
        "order_date": F.isnotnull("order_date"),
    }
    return (
        json.with_json_fields(requests, "body", ORDER_FIELDS)
        .withColumns(values)
        .withColumn("violations", _violations(rules))
        .withColumns({name: F.when(is_valid(), F.col(name)) for name in ORDER_FIELDS})
        .drop("body", "fields")
    )


def is_valid() -> Column:
    """Whether a validated request has no field rule violations."""
    return F.size("violations") == 0


def _violations(rules: Mapping[str, Column]) -> Column:
    return F.when(F.isnull("fields"), F.lit(["body"])).otherwise(all_violations(rules))


def count_submitted_emails(requests: DataFrame) -> DataFrame:
    """Count distinct customer ``requests`` per submitted email, including invalid emails."""
    bodies = (
        requests.where("resource = 'customers'").select("request_id", "body").dropna()
    )
    parsed = json.with_json_fields(bodies.distinct(), "body", ["email"])
    emails = parsed.select(
        json.json_string(F.col("fields.email")).alias("email")
    ).dropna()
    return emails.groupBy("email").agg(F.count("*").alias("requests"))
