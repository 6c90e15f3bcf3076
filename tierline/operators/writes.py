"""Apply queued writes in bulk, giving each the status code the service would have returned.

Requests go through three steps. The precheck step validates each request independently and leaves
``status_code`` null if it passes. The decide step resolves email uniqueness conflicts. Finally,
accepted requests are assigned ids and converted to rows. Steps that read their input more than
once say so: pass them stored or cached rows to avoid parsing request bodies twice.

A patch or an order may have a ``customer_ref`` instead of a customer id: the request id of the
insert that creates that customer. ``resolve_customer_refs`` maps it to a customer id once the
insert is decided.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators import requests as checks
from tierline.operators.email_claims import resolve_email_claims
from tierline.operators.requests import (
    BAD_REQUEST,
    CONFLICT,
    CREATED,
    CUSTOMER_FIELDS,
    INVALID,
    NOT_FOUND,
    OK,
    ORDER_FIELDS,
    is_customer_insert,
    is_customer_patch,
    is_login,
    is_order_insert,
)
from tierline.operators.trail import CREATE, LOGIN, UPDATE
from tierline.scale.joins import join_dimension
from tierline.scale.ranking import number_rows


def precheck_customer_inserts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate and precheck customer inserts, rejecting failures with 401, 403 or 422."""
    authorized = checks.authorize(requests.where(is_customer_insert()), users)
    return _reject_invalid_requests(checks.validate_customers(authorized))


def precheck_patches(
    requests: DataFrame, users: DataFrame, customers: DataFrame
) -> DataFrame:
    """Deduplicate and precheck patches, adding ``original_email``. Unknown customers get a 404."""
    patches = requests.where(is_customer_patch())
    prechecked = _reject_invalid_requests(
        checks.validate_customers(checks.authorize(patches, users))
    )
    original_emails = customers.select(
        "customer_id", F.col("email").alias("original_email")
    )
    return _require_customer(prechecked, original_emails, NOT_FOUND, profile=patches)


def decide_order_inserts(
    requests: DataFrame, users: DataFrame, customers: DataFrame
) -> DataFrame:
    """Assign a status to each distinct order insert. Orders never conflict with each other."""
    inserts = requests.where(is_order_insert())
    prechecked = _reject_invalid_requests(
        checks.validate_orders(checks.authorize(inserts, users))
    )
    customer_checked = _require_customer(
        prechecked, customers.select("customer_id"), BAD_REQUEST, inserts
    )
    return _set_pending_status(customer_checked, F.lit(CREATED))


def decide_logins(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Assign a status to each distinct login attempt."""
    return checks.authorize(requests.where(is_login()).drop("body"), users).drop(
        "password_ok"
    )


def decide_customer_inserts(prechecked: DataFrame, customers: DataFrame) -> DataFrame:
    """Accept the first insert for each unused email. Reads ``prechecked`` twice."""
    first_claims = _find_first_email_claims(
        prechecked.where(_is_pending()), customers
    ).select("request_id", "_won")
    status = F.when(F.col("_won"), CREATED).otherwise(CONFLICT)
    return _set_pending_status(
        prechecked.join(first_claims, "request_id", "left"), status
    ).drop("_won")


def decide_patches(prechecked: DataFrame, customers: DataFrame) -> DataFrame:
    """Evaluate patches as one batch against the original table. Reads ``prechecked`` twice.

    An email in use before the batch stays unavailable, so swaps fail. An unused email is assigned
    to the customer of the first patch that requests it.
    """
    changes_email = _is_pending() & ~F.col("email").eqNullSafe(F.col("original_email"))
    patches = prechecked.withColumn("_wanted", F.when(changes_email, F.col("email")))
    first_claims = _find_first_email_claims(
        patches.where(F.isnotnull("_wanted")), customers
    ).select(F.col("email").alias("_wanted"), "customer_id", "_won")
    joined = join_dimension(patches, first_claims, ["_wanted", "customer_id"])
    status = F.when(F.isnull("_wanted") | F.col("_won"), OK).otherwise(CONFLICT)
    return _set_pending_status(joined, status).drop("_wanted", "_won")


def decide_in_sequence(prechecked: DataFrame, customers: DataFrame) -> DataFrame:
    """Evaluate inserts and patches as if applied serially. Reads ``prechecked`` several times.

    An email released by one request can be claimed by a later one.
    """
    customer_ref = _customer_ref(prechecked)
    claims = prechecked.where(_is_pending() & F.isnotnull("email")).select(
        F.col("request_id").alias("seq"),
        F.when(is_customer_patch() & customer_ref.isNull(), F.col("customer_id")).alias(
            "owner"
        ),
        F.when(is_customer_patch(), customer_ref).alias("newcomer"),
        "email",
    )
    email_owners = customers.select(F.col("customer_id").alias("owner"), "email")
    granted_claims = resolve_email_claims(claims, email_owners).select(
        F.col("seq").alias("request_id"), F.lit(True).alias("_won")
    )
    success_status = F.when(is_customer_patch(), OK).otherwise(CREATED)
    status = F.when(F.isnull("email") | F.col("_won"), success_status).otherwise(
        CONFLICT
    )
    return _set_pending_status(
        prechecked.join(granted_claims, "request_id", "left"), status
    ).drop("_won")


def resolve_customer_refs(
    requests: DataFrame, outcomes: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Replace each ``customer_ref`` to an accepted insert in ``outcomes`` with the new customer id.

    Unresolved references are kept and used as a placeholder ``customer_id`` for field validation.
    If given, ``profile`` (the stored rows that ``requests`` derive from) is used to detect hot keys.
    """
    created_customers = outcomes.where(F.isnotnull("new_customer_id")).select(
        F.col("request_id").alias("customer_ref"),
        F.col("new_customer_id").alias("_created"),
    )
    customer_ref = F.when(~is_customer_insert(), F.col("customer_ref"))
    resolved_columns = {
        "customer_id": F.coalesce("_created", "customer_ref", "customer_id"),
        "customer_ref": F.when(F.isnull("_created"), F.col("customer_ref")),
    }
    with_refs = requests.withColumn("customer_ref", customer_ref)
    profile = (
        with_refs
        if profile is None
        else profile.withColumn("customer_ref", customer_ref)
    )
    joined = join_dimension(
        with_refs, created_customers, "customer_ref", profile=profile
    )
    return joined.withColumns(resolved_columns).select(*requests.columns)


def reject_unresolved_refs(decided: DataFrame) -> DataFrame:
    """Reject otherwise valid requests whose ``customer_ref`` did not resolve to a customer."""
    error_status = F.when(is_customer_patch(), NOT_FOUND).otherwise(BAD_REQUEST)
    should_reject = F.isnotnull("customer_ref") & F.col("status_code").isin(
        OK, CREATED, CONFLICT
    )
    return decided.withColumn(
        "status_code", F.coalesce(F.when(should_reject, error_status), "status_code")
    )


def is_accepted() -> Column:
    """Whether a decided request succeeded."""
    return F.col("status_code").isin(OK, CREATED)


def assign_ids(
    decided: DataFrame,
    last_customer_id: int | None = None,
    last_order_id: int | None = None,
    last_event_id: int | None = None,
) -> DataFrame:
    """Continue the given id sequences in request order. Reads ``decided`` several times.

    Adds ``new_customer_id``, ``new_order_id`` and ``event_id``. Rejected writes consume no id.
    """
    sequences = {
        "new_customer_id": (last_customer_id, is_accepted() & is_customer_insert()),
        "new_order_id": (last_order_id, is_accepted() & is_order_insert()),
        "event_id": (last_event_id, is_accepted() | is_login()),
    }
    offsets = {
        name: last_id for name, (last_id, _) in sequences.items() if last_id is not None
    }
    conditions = {name: sequences[name][1] for name in offsets}
    numbered = number_rows(decided, F.col("request_id"), conditions)
    return numbered.withColumns(
        {name: F.col(name) + last_id for name, last_id in offsets.items()}
    )


def customer_record() -> Column:
    """Build the customer row inserted by a request with assigned ids, or null if there is none."""
    return _build_record("new_customer_id", "customer_id", *CUSTOMER_FIELDS)


def order_record() -> Column:
    """Build the order row inserted by a request with assigned ids, or null if there is none."""
    return _build_record("new_order_id", "order_id", "customer_id", *ORDER_FIELDS)


def extract_inserted_rows(numbered: DataFrame, record: Column) -> DataFrame:
    """Flatten the non-null ``record`` structs into a table."""
    return (
        numbered.where(record.isNotNull())
        .select(record.alias("record"))
        .select("record.*")
    )


def build_request_outcomes(numbered: DataFrame, record: Column) -> DataFrame:
    """Return each request's status with the columns of the row it inserted."""
    outcomes = numbered.withColumn("record", record)
    return outcomes.select("request_id", "status_code", "record.*")


def apply_patches(customers: DataFrame, decided: DataFrame) -> DataFrame:
    """Apply accepted patches to the customers and add a ``patches_applied`` count.

    Each field takes its value from the last patch that includes it, which may be an explicit null.
    """
    latest_values = [
        F.max(F.when(F.col("sent")[name], F.struct("request_id", name))).alias(
            f"_last_{name}"
        )
        for name in CUSTOMER_FIELDS
    ]
    merged_patches = (
        decided.where(is_customer_patch() & is_accepted())
        .groupBy("customer_id")
        .agg(*latest_values, F.count("*").alias("patches_applied"))
    )
    patched_columns = {
        name: F.expr(f"if(_last_{name} IS NULL, {name}, _last_{name}.{name})")
        for name in CUSTOMER_FIELDS
    }
    return (
        customers.join(merged_patches, "customer_id", "left")
        .withColumns(patched_columns)
        .fillna({"patches_applied": 0})
        .select(*customers.columns, "patches_applied")
    )


def build_audit_events(numbered: DataFrame) -> DataFrame:
    """Build an audit event for each login attempt and accepted write, with its ``request_id``."""
    action = (
        F.when(is_login(), LOGIN).when(is_customer_patch(), UPDATE).otherwise(CREATE)
    )
    detail = (
        F.when(
            is_login(),
            F.when(is_accepted(), "successful login").otherwise("failed login"),
        )
        .when(is_order_insert(), F.concat(F.lit("order_id="), "new_order_id"))
        .otherwise(
            F.concat(
                F.lit("customer_id="), F.coalesce("new_customer_id", "customer_id")
            )
        )
    )
    return numbered.where(F.isnotnull("event_id")).select(
        F.col("event_id").alias("id"),
        "request_id",
        "username",
        F.when(is_accepted(), F.col("role")).alias("role"),
        action.alias("action"),
        "resource",
        detail.alias("detail"),
        "status_code",
        F.col("received_at").alias("created_at"),
    )


def _reject_invalid_requests(validated: DataFrame) -> DataFrame:
    error_status = F.coalesce(
        F.nullif("status_code", F.lit(OK)), F.when(~checks.is_valid(), INVALID)
    )
    return validated.withColumn("status_code", error_status).drop(
        "violations", "password_ok"
    )


def _is_pending() -> Column:
    return F.isnull("status_code")


def _set_pending_status(requests: DataFrame, status: Column) -> DataFrame:
    """Set ``status_code`` to ``status`` where it is still null."""
    return requests.withColumn("status_code", F.coalesce("status_code", status))


def _require_customer(
    requests: DataFrame, customers: DataFrame, error_status: int, profile: DataFrame
) -> DataFrame:
    customer_lookup = customers.withColumn("_exists", F.lit(True))
    joined = join_dimension(requests, customer_lookup, "customer_id", profile=profile)
    may_exist = F.coalesce(
        _customer_ref(requests) < F.col("request_id"), F.isnotnull("_exists")
    )
    return _set_pending_status(joined, F.when(~may_exist, error_status)).drop("_exists")


def _customer_ref(requests: DataFrame) -> Column:
    has_refs = "customer_ref" in requests.columns
    return F.col("customer_ref") if has_refs else F.lit(None).cast("bigint")


def _find_first_email_claims(claims: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the earliest claim on each email that no existing customer uses."""
    first_claims = claims.groupBy("email").agg(
        F.min("request_id").alias("request_id"),
        F.min_by("customer_id", "request_id").alias("customer_id"),
    )
    existing_emails = customers.select("email").distinct()
    return first_claims.join(existing_emails, "email", "left_anti").withColumn(
        "_won", F.lit(True)
    )


def _build_record(new_id_column: str, key: str, *fields: str) -> Column:
    record = F.struct(
        F.col(new_id_column).alias(key),
        *fields,
        F.col("received_at").alias("created_at"),
    )
    return F.when(F.isnotnull(new_id_column), record)
