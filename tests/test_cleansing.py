"""Test cleansing, marts and data quality checks against hand-computed results."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import customer, order
from tests.support import (
    assert_same_rows,
    collect_by_key,
    money,
    collect_records,
    table,
    values,
)
from tierline.operators import cleansing, lookups, marts, quality, reports
from tierline.operators.cleansing import QUARANTINE_REASON


def cleanse_customer_rows(spark, *rows):
    return cleansing.cleanse_customers(table(spark, "customers_raw", rows))


def test_standardizes_customer_fields(spark):
    raw_row = customer(
        1,
        name=" o'NEIL mary-JANE\t",
        email=" A@B.Com ",
        phone="+1 (२) 3",
        city=" ÉVORA",
    )
    assert values(
        cleanse_customer_rows(spark, raw_row), "name", "email", "phone", "city"
    ) == [("O'neil Mary-jane\t", "a@b.com", "13", "Évora")]


def test_quarantine_reason_is_first_failed_rule(spark):
    emails = [None, "", "no-at-sign", "a@b", "a@b.co\t", "a@b.co\n", "a@b.co\n\n"]
    rows = [
        customer(customer_id, email=email, city="")
        for customer_id, email in enumerate(emails)
    ]
    malformed = ("email_invalid_format", "")
    assert collect_by_key(
        cleanse_customer_rows(spark, *rows, customer(None)),
        "customer_id",
        QUARANTINE_REASON,
        "city",
    ) == {
        None: ("customer_id_null", "Chennai"),
        0: ("email_null", ""),
        **dict.fromkeys([1, 2, 3, 4, 6], malformed),
        5: (None, "Unknown"),
    }


def test_deduplication_keeps_latest_record_even_if_invalid(spark):
    result = cleanse_customer_rows(
        spark, customer(1, day=1), customer(1, day=2, email="bad")
    )
    assert values(result, QUARANTINE_REASON) == ["email_invalid_format"]


CUSTOMER_VERSION_STRATEGY = st.builds(
    customer,
    st.sampled_from([None, 1, 2]),
    day=st.integers(0, 1),
    name=st.none() | st.text("aZ é", max_size=2),
)


@settings(max_examples=10, deadline=None, database=None)
@given(rows=st.lists(CUSTOMER_VERSION_STRATEGY), data=st.data())
def test_cleansing_ignores_row_order_and_duplicates_and_preserves_keys(
    spark, rows, data
):
    baseline = values(cleanse_customer_rows(spark, *rows))
    assert (
        values(cleanse_customer_rows(spark, *data.draw(st.permutations(rows * 2))))
        == baseline
    )
    assert len(baseline) == len({row["customer_id"] for row in rows})


def test_quarantines_invalid_orders_and_orders_of_rejected_customers(any_spark):
    valid_customers = cleansing.filter_valid(
        cleanse_customer_rows(any_spark, customer(1), customer(2, email=None))
    )
    orders = [
        order(1, 1),
        order(2, 99, "0", quantity=0),
        order(3, 1, "-5"),
        order(4, 99, quantity=None),
        order(5, 2),
        order(6, None),
        order(None, 1, product_name=None, order_date=None),
    ]
    result = cleansing.cleanse_orders(
        table(any_spark, "orders_raw", orders), valid_customers
    )
    assert collect_by_key(result, "order_id", QUARANTINE_REASON) == {
        **dict.fromkeys([1, None]),
        **dict.fromkeys([2, 3], "amount_not_positive"),
        4: "quantity_not_positive",
        **dict.fromkeys([5, 6], "customer_id_not_found"),
    }


def test_marts_match_expected_aggregates(spark):
    customers = [
        customer(1),
        customer(2, city="mumbai"),
        customer(3, city=" MUMBAI"),
        customer(4),
    ]
    orders = [
        order(1, 1, "100", quantity=2),
        order(2, 1, "0.01", order_date=None),
        order(None, 1, "0.01"),
        order(3, 2, "60"),
        order(4, 3, "60"),
    ]
    sales = marts.LandedSales(
        table(spark, "customers_raw", customers), table(spark, "orders_raw", orders)
    )
    metrics = collect_by_key(
        sales.by_customer(),
        "customer_id",
        "total_revenue",
        "order_count",
        "avg_order_value",
    )
    assert metrics == {
        1: (money("100.02"), 2, money("33.34")),
        2: (60, 1, 60),
        3: (60, 1, 60),
    }
    assert values(sales.by_city()) == [
        ("Chennai", money("100.02"), 2),
        ("Mumbai", 120, 2),
    ]
    assert values(sales.by_day()) == [
        (None, money("0.01"), 1),
        (date(2025, 5, 1), money("220.01"), 3),
    ]
    top_customers = reports.top_customers(sales.by_customer(), size=2)
    assert collect_by_key(top_customers, "position", "customer_id") == {1: 1, 2: 2}
    kpis = reports.kpi_summary(sales.per_clean_customer())
    assert collect_by_key(kpis, "viewer_group", "total_orders", "total_customers")[
        "analysts"
    ] == (4, 2)


def test_orphan_orders_are_aggregated_under_unknown_city(spark):
    orders = table(spark, "shop_orders", [order(1, 9)])
    empty_customers = table(spark, "shop_customers", [])
    assert values(
        marts.city_revenue(marts.aggregate_customer_sales(orders, empty_customers))
    ) == [("Unknown", 10, 1)]


def test_dashboard_groups_null_unknown_and_empty_cities_separately(spark):
    customers = [
        customer(1, city=None),
        customer(2, city="Unknown"),
        customer(3, city=""),
        customer(4),
    ]
    orders = [order(1, 1, "5"), order(2, 2, "7"), order(3, 3, "5"), order(4, 99, "100")]
    shop_dfs = table(spark, "shop_customers", customers), table(
        spark, "shop_orders", orders
    )
    (metrics,) = collect_records(reports.dashboard_metrics(*shop_dfs, top_size=2))
    assert (metrics["total_revenue"], metrics["total_customers"]) == (117, 4)
    assert [entry["customer_id"] for entry in metrics["top_customers"]] == [2, 1]
    cities = [tuple(entry.values()) for entry in metrics["revenue_by_city"]]
    assert cities == [("Unknown", 7), ("", 5), ("Unknown", 5)]


def test_offset_lookup_matches_paginated_rows(spark):
    df = spark.range(25).selectExpr("1000 - id * id AS order_id")
    pages = lookups.paginate(df, "order_id", page_size=10)
    last_page = pages.where("page_no = 2").select("order_id")
    assert_same_rows(lookups.get_page(df, "order_id", skip=20, limit=10), last_page)


def test_uniqueness_check_counts_keys_and_only_critical_checks_fail_gate(spark):
    customers = [
        *[customer(1)] * 3,
        customer(None, email=""),
        customer(None, email=None),
    ]
    entities = {
        "customers": table(spark, "customers_raw", customers),
        "orders": table(
            spark, "orders_raw", [order(1, 1, None), *[order(2, None)] * 2]
        ),
    }
    warning_check = quality.RowCheck(
        "has_phone", "customers", "phone IS NULL", severity="warning"
    )
    report = quality.run_checks(entities, [*quality.STANDARD_CHECKS, warning_check])
    assert collect_by_key(report, "check_name", "failed_records") == {
        "email_not_null": 1,
        "customer_id_unique": 2,
        "amount_positive": 0,
        "order_customer_exists": 2,
        "has_phone": 5,
    }
    with pytest.raises(quality.QualityGateError) as exc_info:
        quality.enforce_gate(report)
    assert exc_info.value.checks == (
        "customer_id_unique",
        "email_not_null",
        "order_customer_exists",
    )
    quality.enforce_gate(quality.run_checks(entities, [warning_check]))
