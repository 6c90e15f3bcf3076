"""Test jobs on small synthetic inputs against results computed by hand from the business rules."""

from datetime import date

import pytest

from tests.rows import (
    USERS,
    make_audit_rows,
    customer,
    action_log_entry,
    create_customer_request,
    order,
    update_customer_request,
    report,
)
from tests.support import at, collect_by_key, values, write_inputs
from tierline.plans import compliance, data_quality, gold, monitoring, service, silver
from tierline.sources import tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input tables, forwarding extra arguments."""
    return lambda job, *args, **inputs: job(
        spark, write_inputs(tmp_path, **inputs), *args
    )


def test_history_skips_formatting_changes_and_versions_reverted_values(run):
    cities = enumerate([" pune ", "PUNE", None, "Pune"], start=1)
    versions = [customer(1, day, city=city) for day, city in cities]
    versions += [customer(2, email="broken"), customer(None)]
    history_df = run(silver.customer_history, customers_raw=versions)
    assert values(
        history_df, "customer_id", "version_no", "city", "valid_from", "valid_to"
    ) == [
        (1, 1, "Pune", at(1, 20), at(3, 20)),
        (1, 2, "Unknown", at(3, 20), at(4, 20)),
        (1, 3, "Pune", at(4, 20), None),
        (2, 1, "Chennai", at(0, 20), None),
    ]


def test_revenue_is_attributed_to_city_as_of_order_creation(run):
    versions = [
        customer(1, 1, city="Pune"),
        customer(1, 3, city="Goa"),
        customer(1, 5, city="Agra"),
    ]
    created_at_by_amount = {
        "1": at(0),
        "2": at(3, 20),
        "4": at(3, 20, -1),
        "8": None,
        "-16": at(4),
    }
    orders = [
        order(int(amount), 1, amount, created_at=time)
        for amount, time in created_at_by_amount.items()
    ]
    revenue_df = run(
        gold.city_revenue_as_ordered, customers_raw=versions, orders_raw=orders
    )
    assert values(revenue_df) == [("Agra", 8, 15), ("Goa", 2, 0), ("Pune", 5, 0)]


def test_backfilled_counts_reclassify_orders_when_customer_validity_changes(run):
    customers = [
        customer(1, 1),
        customer(1, 1),
        customer(1, 3, email=None),
        customer(1, 4),
    ]
    orders = [order(1, 1, day=1), order(2, 9, day=2), order(1, 1, "0", day=5)]
    assert values(
        run(silver.audit_count_backfill, customers_raw=customers, orders_raw=orders)
    ) == [
        (date(2025, 6, 1), 2, 1, 1, 0, 1, 0),
        (date(2025, 6, 2), 2, 2, 1, 0, 1, 1),
        (date(2025, 6, 3), 3, 2, 0, 1, 0, 2),
        (date(2025, 6, 4), 4, 2, 1, 0, 1, 1),
        (date(2025, 6, 5), 4, 3, 1, 0, 0, 2),
    ]


def test_reconciliation_accounts_for_every_difference(run):
    source_orders = [
        order(1, 1, "1"),
        order(2, 1, "2"),
        order(3, 1, "4"),
        order(4, 1, "8"),
    ]
    raw_orders = [
        order(2, 1, "0"),
        order(3, 1, "5"),
        order(4, 1, "8", order_date=date(2025, 5, 2)),
        order(9, 1, "16", order_date=None),
    ]
    inputs = {
        "shop_orders": source_orders,
        "orders_raw": raw_orders,
        "customers_raw": [customer(1)],
    }
    assert values(run(data_quality.revenue_reconciliation, **inputs)) == [
        (None, 0, 0, 0, 16, 16),
        (date(2025, 5, 1), 15, 1, 2, -7, 5),
        (date(2025, 5, 2), 0, 0, 0, 8, 8),
    ]


def test_incident_replay_uses_earlier_prediction_for_aborted_run(run):
    checks = [
        *report(1, 1, 1),
        *report(2, 1, 0),
        *report(3, 0, 0),
        *report(1, 5, catalog="b"),
    ]
    counts = make_audit_rows([5, 5, 5])[::2]
    assert values(
        run(monitoring.incident_replay, check_history=checks, count_history=counts)
    ) == [
        ("a", at(1, 20), "DataQuality", "CRITICAL", 40, 2, at(1, 21)),
        ("a", at(1, 20), "PredictiveMaintenance", "MEDIUM", 40, 2, at(1, 21)),
        ("a", at(2, 20), "DataQuality", "HIGH", 40, 1, at(1, 21)),
        ("a", at(2, 20), "PredictiveMaintenance", "MEDIUM", 40, 1, at(1, 21)),
        ("b", at(1, 20), "DataQuality", "HIGH", 0, 1, None),
    ]


def test_patch_customers_applies_valid_updates_and_records_status_codes(run, warehouse):
    cases = [
        (200, update_customer_request(1, 1, city="Pune", phone=None)),
        (200, update_customer_request(2, 1, city="Goa")),
        (200, update_customer_request(3, 1)),
        (409, update_customer_request(4, 2, email="p3@example.com")),
        (409, update_customer_request(5, 3, email="p2@example.com")),
        (200, update_customer_request(6, 2, email="new@example.com")),
        (409, update_customer_request(7, 3, email="new@example.com", city="Agra")),
        (404, update_customer_request(8, 9, city="Agra")),
        (422, update_customer_request(9, 3, name="", city="Agra")),
        (403, update_customer_request(10, 3, city="Agra") | {"username": "ana"}),
        (401, update_customer_request(11, 3, city="Agra") | {"username": "nobody"}),
    ]
    patched_df = run(
        service.patch_customers,
        warehouse,
        shop_customers=[
            customer(customer_id, phone="123") for customer_id in (1, 2, 3)
        ],
        api_requests=[request for _, request in cases] * 2,
        app_users=USERS,
    )
    assert collect_by_key(
        patched_df, "customer_id", "email", "phone", "city", "patches_applied"
    ) == {
        1: ("p1@example.com", None, "Goa", 3),
        2: ("new@example.com", "123", "Chennai", 1),
        3: ("p3@example.com", "123", "Chennai", 0),
    }
    outcomes = collect_by_key(
        warehouse.read(tables.REQUEST_OUTCOMES), "request_id", "status_code"
    )
    assert outcomes == {request["request_id"]: status for status, request in cases}


def test_access_review_with_default_grants(run):
    cases = [
        (["admins"], None, None, (None, True)),
        (["data_engineers"], "Bronze.orders_raw", "modify", ("bronze", True)),
        (["data_engineers"], "gold.incidents", "DROP", ("gold", False)),
        (["analysts"], "gold", "USE SCHEMA", ("gold", True)),
        (["analysts"], "gold.incidents", "MODIFY", ("gold", False)),
        (["analysts"], "bronze.orders_raw", "SELECT", ("bronze", False)),
        (
            ["analysts", None, "data_engineers"],
            "bronze.orders_raw",
            "SELECT",
            ("bronze", True),
        ),
        (["analysts"], " gold.incidents", "SELECT", (" gold", False)),
        (["Admins"], "gold.incidents", "SELECT", ("gold", False)),
        ([], "gold.incidents", "SELECT", ("gold", False)),
        (None, "gold.incidents", "SELECT", ("gold", False)),
    ]
    columns = "access_id", "accessed_at", "member_of", "table_name", "privilege"
    accesses = [
        dict(zip(columns, (access_id, at(1), *case)))
        for access_id, case in enumerate(cases)
    ]
    reviewed_df = run(compliance.access_review, table_accesses=accesses * 2)
    expected = {access_id: case[-1] for access_id, case in enumerate(cases)}
    assert collect_by_key(reviewed_df, "access_id", "layer", "allowed") == expected


def test_login_covers_writes_only_within_token_lifetime(run):
    log_entries = [
        action_log_entry(1, "root", "CREATE", 0),
        action_log_entry(2, "root", "LOGIN", 0),
        action_log_entry(3, "root", "LOGIN", 470, status_code=401),
        action_log_entry(4, "root", "UPDATE", 480),
        action_log_entry(5, "root", "UPDATE", 480.001),
        action_log_entry(6, "root", "CREATE", -1),
        action_log_entry(7, "Root", "CREATE", 5),
        action_log_entry(8, None, "LOGIN", 0),
        action_log_entry(9, None, "CREATE", 5),
    ]
    unmatched_df = run(compliance.writes_without_login, action_log=log_entries)
    assert collect_by_key(unmatched_df, "id", "last_login_at") == {
        5: at(-30),
        6: None,
        7: None,
        9: None,
    }


def test_email_validation_counts_requests_and_compares_strict_and_pattern_checks(run):
    requests = [
        *[create_customer_request(1, "Ann@Example.com")] * 2,
        update_customer_request(2, 1, email="Ann@Example.com"),
        update_customer_request(3, 1, city="Goa"),
        create_customer_request(4, "a..b@example.com"),
        create_customer_request(5, "zoë@example.com"),
    ]
    validated_df = run(service.strict_email_validation, api_requests=requests)
    columns = (
        "requests",
        "normalized",
        "problem",
        "strict_valid",
        "pattern_valid",
        "disagree",
    )
    assert collect_by_key(validated_df, "email", *columns) == {
        "Ann@Example.com": (2, "Ann@example.com", None, True, True, False),
        "a..b@example.com": (1, None, "local_part_dots", False, True, True),
        "zoë@example.com": (1, "zoë@example.com", None, True, False, True),
    }
