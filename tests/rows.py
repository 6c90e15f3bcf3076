"""Row factories with realistic defaults, so tests only specify the relevant fields.

All people, addresses and accounts are synthetic.
"""

import json
from datetime import date
from decimal import Decimal

from tests.support import at

USERS = [
    {"id": 1, "username": "root", "role": "admin", "created_at": at(0)},
    {"id": 2, "username": "eng", "role": "data_engineer", "created_at": at(0)},
    {"id": 3, "username": "ana", "role": "analyst", "created_at": at(0)},
    {"id": 4, "username": "odd", "role": "Admin", "created_at": at(0)},
]


def customer(customer_id: int | None, day: int = 0, **fields) -> dict:
    """Build a valid customer record ingested on ``day``."""
    return {
        "customer_id": customer_id,
        "name": f"Person {customer_id}",
        "email": f"p{customer_id}@example.com",
        "city": "Chennai",
        "created_at": at(-400),
        "_ingested_at": at(day, 20),
        "_source_system": "shop",
    } | fields


def order(
    order_id: int | None, customer_id: int | None, amount="10", day=0, **fields
) -> dict:
    """Build a valid order record ingested on ``day``."""
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "product_name": "Lamp",
        "quantity": 1,
        "amount": None if amount is None else Decimal(amount),
        "order_date": date(2025, 5, 1),
        "created_at": at(-30),
        "_ingested_at": at(day, 20),
        "_source_system": "shop",
    } | fields


def make_request(
    request_id: int, method: str, resource: str, body=None, **fields
) -> dict:
    """Build an admin request. ``body`` is JSON-encoded unless it is a string or None."""
    return {
        "request_id": request_id,
        "received_at": at(31, minute=request_id % 1000),
        "username": "root",
        "method": method,
        "resource": resource,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    } | fields


def create_customer_request(request_id: int, email: str, **fields) -> dict:
    return make_request(
        request_id, "POST", "customers", {"name": "New", "email": email}, **fields
    )


def update_customer_request(request_id: int, customer_id: int | None, **body) -> dict:
    return make_request(request_id, "PUT", "customers", body, customer_id=customer_id)


def create_order_request(request_id: int, customer_id: int | None, **body) -> dict:
    payload = {
        "product_name": "Lamp",
        "quantity": 1,
        "amount": 5,
        "order_date": "2025-07-01",
    } | body
    return make_request(request_id, "POST", "orders", payload, customer_id=customer_id)


def make_audit_rows(
    row_counts: list[int], table_name: str = "silver.orders", catalog: str = "a"
) -> list[dict]:
    """Build one row-count audit record per nightly run, starting on 1 June."""
    return [
        {
            "catalog_name": catalog,
            "audit_ts": at(day, 21),
            "run_user": "job",
            "table_name": table_name,
            "row_count": row_count,
        }
        for day, row_count in enumerate(row_counts, start=1)
    ]


def report(
    run_day: int, *failed_records: int, catalog: str = "a", **fields
) -> list[dict]:
    """Build a nightly quality report with one check per count, an hour before that day's audit."""
    return [
        {
            "catalog_name": catalog,
            "check_name": f"check_{index}",
            "entity": "orders",
            "failed_records": failed_count,
            "status": "FAIL" if failed_count else "PASS",
            "severity": "critical",
            "run_ts": at(run_day, 20),
        }
        | fields
        for index, failed_count in enumerate(failed_records)
    ]


def sample(
    metric: str, minute: float | None, value: str | None, catalog: str = "a"
) -> dict:
    """Build a metric sample taken ``minute`` minutes after the first nightly run."""
    return {
        "catalog_name": catalog,
        "metric": metric,
        "ts": None if minute is None else at(1, 20, minute),
        "value": None if value is None else Decimal(value),
        "received_at": at(2),
    }


def action_log_entry(
    entry_id: int, username: str | None, action: str, minute: float, **fields
) -> dict:
    """Build a service audit log entry for a successful action."""
    return {
        "id": entry_id,
        "username": username,
        "action": action,
        "resource": "auth" if action == "LOGIN" else "orders",
        "status_code": 201 if action == "CREATE" else 200,
        "created_at": at(-30, minute=minute),
    } | fields
