"""Small input tables in which nearly every row is an edge case.

All data is synthetic, and the corrupt values are intentional.
"""

from datetime import date

from tests.rows import (
    USERS,
    make_audit_rows,
    customer,
    action_log_entry,
    create_customer_request,
    create_order_request,
    order,
    update_customer_request,
    report,
    make_request,
    sample,
)
from tests.support import at

LARGE_ID = 2**40
DTU_METRIC = "dtu_consumption_percent"


def _access_log_row(access_id, groups, table_name, privilege="SELECT", username="u"):
    return {
        "access_id": access_id,
        "accessed_at": at(access_id),
        "username": username,
        "member_of": groups,
        "table_name": table_name,
        "privilege": privilege,
    }


def _with_received_day(day, *requests):
    return [request | {"received_at": at(31 + day)} for request in requests]


def _with_customer_ref(customer_ref, request):
    return request | {"customer_ref": customer_ref}


EDGE_CASE_TABLES = {
    "customers_raw": [
        *[customer(1, -50, name="  o'NEIL  mary-JANE ", phone="(9) 12")] * 3,
        customer(1, -20, city=" bangalore"),
        customer(1, -10, city="BANGALORE"),
        customer(1, 3),
        customer(2, -5),
        customer(2, 2, email="broken"),
        customer(3, -5, email=None, city=""),
        customer(3, 1, email=" P1@Example.com ", city=None, phone="none"),
        customer(4, -5, name="a", email="a@b@c"),
        customer(4, -5, name="Z"),
        customer(4, -5, name=None),
        customer(5, -5, email="five@example.com\n", city="unknown", name="élan ÜBER"),
        customer(6, -5, email="six@example.com\t", created_at=None),
        customer(LARGE_ID, 4, city="  "),
        customer(None, -3, email="a@example.com"),
        customer(None, 5, email="b@example.com"),
    ],
    "orders_raw": [
        *[order(1, 1, "10.01", -40, created_at=at(-60))] * 4,
        order(2, 1, "0.01", -9, created_at=at(-20, 20), product_name="  Tab\t "),
        order(3, 1, "9999999999.99", -9, created_at=None, order_date=None),
        order(4, 2, "4", -4, order_date=date(2023, 12, 31)),
        order(5, 3, "5", -4),
        order(6, 5, "6", -4, order_date=date(2024, 2, 29)),
        order(6, 1, "7", 2, order_date=date(2025, 6, 2)),
        order(7, 1, "7", -4),
        order(7, 1, "-7", 2),
        order(8, 1, None, -4, product_name="x" * 201),
        order(8, 5, "8", 6, product_name=None),
        order(9, None, "9", -4),
        order(10, 99, "10", 1, product_name=""),
        order(11, 1, "11", -2, quantity=None),
        order(11, 1, "1", -2, quantity=0),
        order(12, 4, "12", -2),
        order(LARGE_ID, LARGE_ID, "13", -2),
        order(None, 5, "14", -6),
        order(None, 1, "15", 7),
    ],
    "shop_customers": [
        customer(1, phone="1234567"),
        customer(2, city=None, phone="123-4567"),
        customer(3, city="Unknown", email="p2@example.com"),
        customer(4, city="", email=None),
        customer(LARGE_ID, created_at=at(2)),
    ],
    "shop_orders": [
        order(1, 1, "10.01"),
        order(4, 2, "4"),
        order(6, 3, "4", created_at=at(-31)),
        order(20, 4, "20", order_date=date(2020, 1, 1)),
        order(21, 99, "21", created_at=at(1)),
        order(LARGE_ID, LARGE_ID, "-1", created_at=at(3)),
    ],
    "app_users": USERS,
    "api_requests": [
        make_request(1, "POST", "auth", password_ok=True),
        make_request(2, "POST", "auth", password_ok=None),
        make_request(3, "POST", "auth", password_ok=True, username=None),
        make_request(4, "GET", "audit", username="eng"),
        make_request(5, "GET", "customers", {"email": ""}, username="odd"),
        make_request(6, "PUT", "orders", {}, username="odd"),
        create_customer_request(10, "new@example.com", username="ana"),
        *[create_customer_request(11, "new@example.com")] * 3,
        create_customer_request(12, "new@example.com"),
        create_customer_request(13, "P1@example.com"),
        create_customer_request(14, "p2@example.com"),
        make_request(15, "POST", "customers", '{"name": "Cut'),
        make_request(
            16,
            "POST",
            "customers",
            '{"name": 1, "name": "N", "email": "twice@example.com"}',
        ),
        update_customer_request(20, 1, email="free@example.com", phone=None),
        update_customer_request(21, 2, email="free@example.com", name="Lost"),
        update_customer_request(22, 1, email="free@example.com", city="Pune"),
        update_customer_request(23, 3, email="p2@example.com"),
        update_customer_request(24, 4, email="p1@example.com"),
        update_customer_request(25, 4),
        update_customer_request(26, None, city="Nowhere"),
        update_customer_request(27, 1, name=None, city=["x"]),
        *[create_order_request(30, 1, amount="0.005", quantity="2.0")] * 2,
        create_order_request(31, 99),
        create_order_request(32, None, amount=0.004, order_date="2025-02-30"),
        make_request(33, "POST", "orders", customer_id=1),
        create_order_request(LARGE_ID, LARGE_ID),
    ],
    "api_backlog": [
        *_with_received_day(
            1,
            *[create_customer_request(100, "first@example.com")] * 2,
            _with_customer_ref(
                100, update_customer_request(101, 1, email="second@example.com")
            ),
            create_customer_request(102, "second@example.com"),
            _with_customer_ref(
                102, update_customer_request(103, None, email="third@example.com")
            ),
            _with_customer_ref(102, create_order_request(104, 1)),
            _with_customer_ref(100, create_order_request(105, None)),
            create_order_request(106, LARGE_ID + 1),
            _with_customer_ref(
                200, update_customer_request(107, None, city="Too early")
            ),
            _with_customer_ref(101, create_order_request(108, None)),
            update_customer_request(109, 2, email="third@example.com"),
            make_request(110, "POST", "auth", password_ok=True),
        ),
        *_with_received_day(
            2,
            _with_customer_ref(100, create_customer_request(200, "first@example.com")),
            create_order_request(201, LARGE_ID + 1),
            update_customer_request(202, 4, email="repaired@example.com"),
            _with_customer_ref(
                200, update_customer_request(203, None, email="second@example.com")
            ),
        ),
        *_with_received_day(
            3,
            _with_customer_ref(200, update_customer_request(50, None, city="Chennai")),
            _with_customer_ref(100, create_order_request(300, None)),
            _with_customer_ref(999, create_order_request(301, 1)),
        ),
    ],
    "action_log": [
        action_log_entry(9, "root", "LOGIN", 0),
        action_log_entry(1, "root", "CREATE", 0, detail="order_id=1"),
        action_log_entry(2, "root", "CREATE", 480, detail="order_id=001"),
        action_log_entry(3, "root", "CREATE", 480.01, detail="order_id=77"),
        action_log_entry(4, "root", "UPDATE", 480.01, detail="order_id=4"),
        action_log_entry(5, None, "CREATE", 5, detail="order_id=4\n"),
        action_log_entry(6, None, "LOGIN", 1),
        action_log_entry(7, "Root", "CREATE", 1300, detail="order_id=" + "9" * 19),
        *[
            action_log_entry(20 + n, None, "LOGIN", 2 * n, status_code=401)
            for n in range(7)
        ],
        *[
            action_log_entry(30 + n, "Root", "LOGIN", 1299, status_code=401)
            for n in range(5)
        ],
    ],
    "table_accesses": [
        *[_access_log_row(1, ["analysts", None], "Silver.Customers", "select")] * 3,
        _access_log_row(2, ["analysts", "data_engineers"], "bronze.customers_raw"),
        _access_log_row(3, ["analysts"], "bronze.customers_raw", username=None),
        _access_log_row(4, ["admins"], None, None),
        _access_log_row(5, None, "silver.customers"),
        _access_log_row(6, [], "gold"),
        _access_log_row(7, ["analysts"], "silver.customers_quarantine"),
        _access_log_row(8, ["Analysts"], "gold.x"),
        _access_log_row(9, ["data_engineers"], "gold", " SELECT"),
    ],
    "count_history": [
        *make_audit_rows([100] * 5 + [1000, 100]),
        *make_audit_rows([LARGE_ID] * 5 + [-1], "silver.customers_quarantine"),
        *make_audit_rows([5, 5, 5, 5, 5, 5, 5, 9, 1], "gold.city_revenue"),
        *make_audit_rows([7], catalog="one audit"),
    ],
    "check_history": [
        *report(0, 1, 0),
        *report(1, 2, 3),
        *report(2, 0, 0, status="skipped"),
        *report(6, 4, 0, run_ts=at(6, 21)),
        *report(12, 1, 1, 0, severity="warning"),
        *report(1, 1, 1, 1, 1, catalog="no audit"),
    ],
    "incident_log": [
        {
            "incident_id": LARGE_ID + n,
            "catalog_name": "a",
            "status": status,
            "detected_at": detected_at,
        }
        for n, (status, detected_at) in enumerate(
            [
                ("OPEN", None),
                *[("OPEN", at(1))] * 9,
                ("open", at(2)),
                (None, at(2)),
                ("OPEN", None),
            ]
        )
    ],
    "metric_samples": [
        *[sample(DTU_METRIC, 0, value) for value in ("79.90", "80.10", "80.00", None)],
        sample(DTU_METRIC, 14.99, "80.01"),
        sample(DTU_METRIC, 30, "99"),
        sample(DTU_METRIC, None, "100"),
        *[sample("connection_failed", -1, "2")] * 3,
        sample("Availability", 4, "98.99"),
        sample("availability", 4, "0"),
    ],
}
