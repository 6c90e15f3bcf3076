"""Multi-day tests of a persistent warehouse: successive request queues and repeated refreshes."""

import pytest

from tests import awkward
from tests.rows import (
    USERS,
    customer,
    create_customer_request,
    create_order_request,
    order,
    update_customer_request,
    make_request,
)
from tests.support import (
    at,
    collect_by_key,
    count_file_scans,
    table,
    values,
    write_inputs,
)
from tests.test_sequential_writes import FIELDS
from tierline.operators.governance import Policy
from tierline.plans import service, service_store, stages
from tierline.plans.refresh import run_refresh
from tierline.sources import live_table, tables
from tierline.sources.inputs import read_inputs

SERVICE_TABLES = tables.SERVICE_CUSTOMERS, tables.SERVICE_ORDERS, tables.ACTION_LOG


@pytest.fixture
def serve(spark, warehouse, tmp_path_factory):
    """Return a function that applies requests as one queue and returns their status codes.

    The service tables are seeded with customer 1 and order 7.
    """

    def apply_requests(*requests: dict) -> dict:
        seed_rows = {
            "shop_customers": [customer(1)],
            "shop_orders": [order(7, 1)],
            "app_users": USERS,
        }
        input_dir = write_inputs(
            tmp_path_factory.mktemp("day"), api_backlog=requests, **seed_rows
        )
        queue, users = read_inputs(spark, input_dir, "api_backlog", "app_users")
        seeds = service.read_seed_tables(spark, input_dir)
        outcomes_df = service.apply_queue(warehouse, queue, users, seeds)
        return collect_by_key(outcomes_df, "request_id", "status_code")

    return apply_requests


def test_bulk_jobs_share_state_across_runs(spark, warehouse, tmp_path):
    def write_daily_inputs(name, *requests):
        seed_rows = {"shop_customers": [customer(1)], "shop_orders": [order(7, 1)]}
        return write_inputs(
            tmp_path / name, app_users=USERS, api_requests=requests, **seed_rows
        )

    signup = create_customer_request(1, "new@example.com")
    login = make_request(4, "POST", "auth", password_ok=True)
    service.insert_customers(spark, write_daily_inputs("monday", signup), warehouse)
    tuesday_dir = write_daily_inputs(
        "tuesday",
        signup,
        update_customer_request(2, 2, city="Pune"),
        create_order_request(3, 2),
        login,
    )
    for expected_patches in (1, 0):
        assert service.insert_customers(spark, tuesday_dir, warehouse).isEmpty()
        patched_df = service.patch_customers(spark, tuesday_dir, warehouse)
        assert collect_by_key(patched_df, "customer_id", "patches_applied") == {
            1: 0,
            2: expected_patches,
        }
        service.insert_orders(spark, tuesday_dir, warehouse)
        service.audit_events(spark, tuesday_dir, warehouse)

        customers, orders, action_log = map(warehouse.read, SERVICE_TABLES)
        assert customers.columns == ["customer_id", *FIELDS, "created_at"]
        assert collect_by_key(customers, "customer_id", "city") == {
            1: "Chennai",
            2: "Pune",
        }
        assert collect_by_key(orders, "order_id", "customer_id") == {7: 1, 8: 2}
        details = ["customer_id=2", "customer_id=2", "order_id=8", "successful login"]
        assert collect_by_key(action_log, "id", "detail") == dict(
            enumerate(details, start=1)
        )


def test_interrupted_queue_is_applied_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    seeds = service.read_seed_tables(
        spark, write_inputs(tmp_path, shop_customers=[customer(1)])
    )
    requests = [
        create_customer_request(1, "new@example.com"),
        update_customer_request(2, None, city="Pune") | {"customer_ref": 1},
        create_order_request(3, None) | {"customer_ref": 1},
        update_customer_request(4, 1, city="Goa"),
    ]
    queue = table(spark, "api_backlog", requests)
    users = table(spark, "app_users", USERS)
    original_append = warehouse.append

    def failing_append(name, df):
        if name in (tables.ACTION_LOG, tables.REQUEST_OUTCOMES):
            raise OSError("disk full")
        original_append(name, df)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(warehouse, "append", failing_append)
        service.apply_queue(warehouse, queue, users, seeds)
    assert service.apply_queue(warehouse, queue, users, seeds).isEmpty()

    customers, orders, action_log = map(warehouse.read, SERVICE_TABLES)
    assert collect_by_key(customers, "customer_id", "city") == {1: "Goa", 2: "Pune"}
    assert collect_by_key(orders, "order_id", "customer_id") == {1: 2}
    assert values(action_log, "id") == [1, 2, 3, 4]


def test_queue_and_log_compaction_are_computed_once(serve, written_plans, monkeypatch):
    serve(
        create_customer_request(1, "new@example.com"),
        update_customer_request(2, 1, city="Goa"),
    )
    monkeypatch.setattr(live_table, "MAX_LOGGED_BATCHES", 1)
    written_plans.clear()
    assert serve(
        update_customer_request(3, 2, city="Pune"), create_order_request(4, 2)
    ) == {3: 200, 4: 201}
    assert count_file_scans("api_backlog", written_plans) == 1
    assert sum("request_outcomes/" in plan for plan in written_plans) == 1
    assert sum("customers__1_" in plan for plan in written_plans) == 1
    assert (
        sum("_block" in plan and "product_name" in plan for plan in written_plans) == 1
    )


def test_handles_empty_queues_duplicates_nulls_and_dangling_references(
    serve, warehouse
):
    signup = create_customer_request(1, "new@example.com")
    conflicting_signup = create_customer_request(2, "p1@example.com")
    assert serve() == {}
    assert serve(signup, signup, conflicting_signup) == {1: 201, 2: 409}
    customer_refs = {11: 1, 12: 2, 13: 10, 14: 20, 15: 99, 16: 11}
    requests = [
        signup,
        create_customer_request(10, "ten@example.com", customer_ref=1),
        *[
            create_order_request(request_id, None) | {"customer_ref": ref}
            for request_id, ref in customer_refs.items()
        ],
        update_customer_request(17, None, city="Goa"),
        make_request(18, "POST", "orders"),
        create_order_request(19, 1) | {"username": None},
        create_customer_request(20, "late@example.com"),
        make_request(21, "GET", "orders"),
    ]
    statuses = [201, 201, 400, 201, 400, 400, 400, 404, 422, 401, 201]
    assert serve(*requests, *requests) == dict(enumerate(statuses, start=10))
    assert serve(*requests) == {}
    orders = warehouse.read(tables.SERVICE_ORDERS)
    assert collect_by_key(orders, "order_id", "customer_id") == {7: 1, 8: 2, 9: 3}


def test_last_id_lookup_pushes_down_high_water_mark(serve, warehouse, monkeypatch):
    plans = []
    original_last_id = service_store.last_id

    def recording_last_id(df, key):
        if key == "order_id":
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_last_id(df, key)

    monkeypatch.setattr(service_store, "last_id", recording_last_id)
    serve(create_order_request(1, 1))
    serve(create_order_request(2, 1))
    first_plan, second_plan = [plan for plan in plans if warehouse.catalog in plan]
    assert (
        "GreaterThanOrEqual(order_id,7)" in first_plan
        and "GreaterThanOrEqual(order_id,8)" in second_plan
    )


@pytest.mark.parametrize(("stored", "next_id"), [([50], 51), ([-5], -4), ([], 1)])
def test_id_sequence_continues_from_replaced_table(
    spark, serve, warehouse, stored, next_id
):
    serve(create_order_request(1, 1))
    restored_df = table(
        spark, "shop_orders", [order(order_id, 1) for order_id in stored]
    )
    warehouse.replace(tables.SERVICE_ORDERS, restored_df)
    serve(create_order_request(2, 1))
    assert values(warehouse.read(tables.SERVICE_ORDERS), "order_id") == [
        *stored,
        next_id,
    ]


@pytest.mark.parametrize(("tables", "job"), [("awkward", "writes_to_dashboard")])
def test_corrected_email_releases_quarantined_orders_on_next_refresh(
    job_runs, tables, job
):
    daily_rows = job_runs[tables, job].result()[1].sort_by("queue_no").to_pylist()
    assert [tuple(map(str, row.values())) for row in daily_rows] == [
        ("1", "63.01", "7", "6", "23.01", "4", "5", "2", "4", "1", "3", "40.00"),
        ("2", "68.01", "8", "7", "48.01", "6", "7", "2", "5", "0", "2", "20.00"),
        ("3", "73.01", "9", "7", "53.01", "7", "7", "3", "5", "0", "2", "20.00"),
    ]


@pytest.mark.parametrize(("tables", "job"), [("sample", "refresh_risk_summary")])
def test_schedule_gap_makes_sixth_run_high_risk(job_runs, tables, job):
    runs = job_runs[tables, job].result()[1].sort_by("run_no").to_pylist()
    healthy_values = (
        "LOW",
        0,
        100,
        0,
        0,
        "Pipeline health is normal. No action required.",
        0,
        "HEALTHY",
    )
    assert [tuple(run.values()) for run in runs[:5]] == [
        (n, *healthy_values) for n in range(1, 6)
    ]
    last_run = runs[5]
    assert (
        last_run["risk_level"],
        last_run["risk_score"],
        last_run["dq_pass_rate"],
    ) == ("HIGH", 100, 100)
    assert last_run["anomaly_count"] == last_run["recommendation"].count("z=") >= 4
    assert (last_run["incidents_raised"], last_run["incident_severity"]) == (1, "HIGH")


@pytest.mark.parametrize(("tables", "job"), [("awkward", "lasting_access_policy")])
def test_governed_views_are_current_for_each_group_after_each_refresh(
    job_runs, tables, job
):
    result_pdf = (
        job_runs[tables, job].result()[1].to_pandas().sort_values("customer_id")
    )
    grouped = result_pdf.groupby(["night", "viewer_group"])
    assert grouped.customer_id.agg(list).to_dict() == {
        (1, "admins"): [1, 2, 3],
        (1, "data_engineers"): [1, 2, 3],
        (1, "analysts"): [1],
        (2, "admins"): [1, 2, 3, awkward.LARGE_ID],
        (2, "data_engineers"): [1, 2, 3, awkward.LARGE_ID],
        (2, "analysts"): [1, awkward.LARGE_ID],
    }
    contacts = grouped[["email", "phone"]].first()
    assert tuple(contacts.loc[2, "analysts"]) == ("***@example.com", "******4567")
    assert tuple(contacts.loc[2, "admins"]) == ("p1@example.com", "1234567")


def test_open_session_sees_replaced_customers_with_policy_applied(spark, warehouse):
    source_rows = {"customers": [customer(1, city="pune")], "orders": []}
    run_refresh(
        warehouse,
        lambda entity: table(spark, f"shop_{entity}", source_rows[entity]),
        stop_after="silver",
        policy=Policy(visible_cities=("Pune",)),
    )
    reader_session = spark.newSession()
    view_name = warehouse.sql_name(tables.get_governed_customers_view_name("analysts"))
    assert collect_by_key(reader_session.table(view_name), "customer_id", "email") == {
        1: "***@example.com"
    }
    replacement_df = table(
        spark, "customers_raw", [customer(2, city="Pune"), customer(3)]
    )
    for _ in range(2):
        stages.publish_customers(warehouse, replacement_df, at(2))
        assert collect_by_key(
            reader_session.table(view_name), "customer_id", "email"
        ) == {2: "***@example.com"}
