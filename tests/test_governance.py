import pytest

from tests.rows import customer
from tests.support import table, values, write_inputs
from tierline.operators.governance import (
    DEFAULT_POLICY,
    GROUPS,
    Grant,
    Policy,
    evaluate_access_attempts,
)
from tierline.plans.compliance import governed_customers
from tierline.sources import tables


def test_masking_handles_malformed_values(spark):
    contacts = [("nobody", "12"), ("a@b@c", ""), ("a@", "1234567"), (None, None)]
    rows = [
        customer(n, email=email, phone=phone)
        for n, (email, phone) in enumerate(contacts)
    ]
    masked = DEFAULT_POLICY.mask(table(spark, "shop_customers", rows))
    assert values(masked, "customer_id", "email", "phone") == [
        (0, None, "******12"),
        (1, "***@b", "******"),
        (2, "***@", "******4567"),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        ([], ("***@example.com", "******5678", True, False, False)),
        (["analysts", "admins"], ("ann@example.com", "12345678", True, True, True)),
    ],
)
def test_policy_functions_are_callable_from_sql(spark, groups, expected):
    session = spark.newSession()
    Policy(visible_cities=("St John's",)).register_functions(session, groups)
    result = session.sql(
        """SELECT mask_email('ann@example.com'), mask_phone('12345678'),
                  city_row_filter("St John's"), city_row_filter('Pune'), city_row_filter(NULL)"""
    )
    assert tuple(result.first()) == expected


@pytest.fixture
def no_views_left_behind(spark):
    """Drop temporary views on teardown so they don't leak into the shared session's table listings."""
    yield
    for group in GROUPS:
        spark.catalog.dropTempView(f"customers_for_{group}")


@pytest.mark.usefixtures("no_views_left_behind")
def test_policy_applies_to_views_but_not_base_table(spark, warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path, customers_raw=[customer(1), customer(2, city=None)]
    )
    governed_customers(spark, data_dir, warehouse)
    assert values(spark.sql("SELECT * FROM customers_for_analysts"), "email") == [
        "***@example.com"
    ]
    unmasked_emails = ["p1@example.com", "p2@example.com"]
    assert (
        values(spark.sql("SELECT * FROM customers_for_admins"), "email")
        == unmasked_emails
    )
    assert values(warehouse.read(tables.CUSTOMERS), "email") == unmasked_emails


def test_revoke_only_cancels_grant_for_same_group(spark):
    memberships = [["a"], ["a", "b"], ["b"], ["c"], None]
    attempt = {"table_name": "Silver.orders", "privilege": "select"}
    rows = [
        attempt | {"access_id": n, "member_of": groups}
        for n, groups in enumerate(memberships)
    ]
    grants = Grant("a"), Grant("b", ("silver",), ("SELECT",))
    revokes = [Grant("a", ("SILVER",), ("select",))] * 2 + [
        Grant("b", ("gold",)),
        Grant("c"),
    ]
    result = evaluate_access_attempts(
        table(spark, "table_accesses", rows), grants, revokes
    )
    assert values(result.where("allowed"), "access_id") == [1, 2]
