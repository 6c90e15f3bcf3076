import re
from collections import defaultdict

from tests.rows import customer
from tests.support import collect_by_key, collect_records, table
from tierline.functions.text import EMAIL_PATTERN
from tierline.operators.identity import build_identity_groups
from tierline.sources.inputs import read_input


def reference_customer_groups(customers: list[dict]) -> dict:
    """Return each customer's group ID and size by traversing shared emails and phone numbers."""
    contacts_by_id = defaultdict(list)
    ids_by_contact = defaultdict(set)
    for row in customers:
        email = (row.get("email") or "").strip(" ").lower()
        phone = re.sub("[^0-9]", "", row.get("phone") or "")
        is_email = re.match(EMAIL_PATTERN + "$", email)
        for contact, is_valid in ((email, is_email), (phone, len(phone) >= 7)):
            if is_valid:
                contacts_by_id[row["customer_id"]].append(contact)
                ids_by_contact[contact].add(row["customer_id"])
    groups = {}
    for row in customers:
        group, reachable = set(), {row["customer_id"]}
        while reachable != group:
            group = reachable
            reachable = group.union(
                *[
                    ids_by_contact[contact]
                    for member in group
                    for contact in contacts_by_id[member]
                ]
            )
        groups[row["customer_id"]] = (min(group), len(group))
    return groups


def test_identity_groups_match_reference_on_sample_data(spark, sample_dir):
    customers = read_input(spark, sample_dir, "shop_customers")
    groups = collect_by_key(
        build_identity_groups(customers), "customer_id", "group_id", "group_size"
    )
    assert groups == reference_customer_groups(collect_records(customers))


def test_identity_groups_handle_long_chain_shared_phone_and_invalid_contacts(
    strained_spark,
):
    chain = [
        customer(
            n * 37 % 41,
            email=f" Link{n // 2}@example.com",
            phone=f"555-{(n + 1) // 2:04d}",
        )
        for n in range(41)
    ]
    shared_phone_rows = [customer(100 + n, phone="(900) 0000") for n in range(30)]
    singletons = [
        customer(200 + n, email=[None, "", "a@b"][n % 3], phone="123456")
        for n in range(6)
    ]
    rows = [*chain, *shared_phone_rows, *singletons]
    groups = build_identity_groups(table(strained_spark, "shop_customers", rows))
    expected = reference_customer_groups(rows)
    assert collect_by_key(groups, "customer_id", "group_id", "group_size") == expected
    assert {size for _, size in expected.values()} == {41, 30, 1}
