"""Compare bulk processing of a request queue with a sequential Python reference implementation."""

import json
import random
from collections import Counter, defaultdict
from itertools import count
from operator import itemgetter

import pytest
from tests.support import run_sql, values
from tierline.operators.email_claims import resolve_email_claims
from tierline.plans.service import apply_write_requests
from tierline.sources import tables
from tierline.sources.inputs import create_literal_df
from tierline.specifications import load_sql_specifications

FIELDS = ("name", "email", "phone", "city")


def grant_sequentially(claims, initial_emails) -> list[int]:
    email_by_owner = dict(initial_emails)
    granted_seqs = []
    for seq, owner, email, create_seq in sorted(claims):
        claimant = (
            ("new", seq if create_seq is None else create_seq)
            if owner is None
            else owner
        )
        if create_seq is not None and claimant not in email_by_owner:
            continue
        if (
            email_by_owner.get(claimant) == email
            or email not in email_by_owner.values()
        ):
            email_by_owner[claimant] = email
            granted_seqs.append(seq)
    return granted_seqs


def assert_matches_sequential(spark, claims, initial_emails):
    claims = [(*claim, None)[:4] for claim in claims]
    granted_df = resolve_email_claims(
        create_literal_df(
            spark, claims, "seq bigint, owner bigint, email string, newcomer bigint"
        ),
        create_literal_df(spark, initial_emails.items(), "owner bigint, email string"),
    )
    assert values(granted_df, "seq") == grant_sequentially(claims, initial_emails)


def generate_conflicting_claims(seed: int, count: int, length: int):
    """Generate interleaved claims from independent groups of owners competing for a few emails."""
    rng, claims, initial_emails = random.Random(seed), [], {}
    for group in range(count):
        owners = [group * 10 + i for i in range(rng.randint(1, 5))]
        emails = [f"{group}-{i}" for i in range(rng.randint(2, 8))]
        initial_emails |= {owner: rng.choice([None, *emails[:3]]) for owner in owners}
        claims += [
            (rng.choice([None, *owners * 6]), rng.choice(emails)) for _ in range(length)
        ]
    rng.shuffle(claims)
    return [(3 * i - 50, *claim) for i, claim in enumerate(claims)], initial_emails


def test_random_conflicting_claims(any_spark):
    assert_matches_sequential(
        any_spark, *generate_conflicting_claims(seed=1, count=300, length=16)
    )


def test_follow_up_claims_require_successful_customer_creation(any_spark):
    claims, initial_emails = generate_conflicting_claims(seed=3, count=300, length=16)
    rng = random.Random(4)
    create_seqs_by_group = defaultdict(list)
    mixed_claims = []
    for seq, owner, email in claims:
        create_seqs = create_seqs_by_group[email.partition("-")[0]]
        draw = rng.random()
        if create_seqs and draw < 0.4:
            mixed_claims.append((seq, None, email, rng.choice(create_seqs)))
        elif owner is None or draw > 0.8:
            mixed_claims.append((seq, None, email))
            create_seqs.append(seq)
        else:
            mixed_claims.append((seq, owner, email))
    assert_matches_sequential(any_spark, mixed_claims, initial_emails)


def test_conflict_groups_spanning_multiple_arrow_batches(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    assert_matches_sequential(
        spark, *generate_conflicting_claims(seed=2, count=4, length=40)
    )


@pytest.mark.parametrize("first_wanted", ["free", "held for good"])
def test_long_chain_of_dependent_email_claims(spark, first_wanted):
    initial_emails = {owner: f"email {owner}" for owner in range(300)} | {
        -1: "held for good"
    }
    claims = [(0, 0, first_wanted), *[(n, n, f"email {n - 1}") for n in range(1, 300)]]
    assert_matches_sequential(spark, claims, initial_emails)


def get_validated_writes(data_dir: str, source: str) -> list[dict]:
    """Return distinct write requests, with ``refusal`` and ``is_valid`` from the SQL specs."""
    ref_expr = "customer_ref" if source == "api_backlog" else "NULL::BIGINT"
    requests_cte = f"""WITH api_requests AS (
        SELECT COLUMNS(lambda name: name NOT LIKE 'customer%'), {ref_expr} AS ref,
               coalesce(ref, sent.customer_id) AS customer_id FROM main.{source} sent), """

    def run_spec(name: str) -> list[dict]:
        return run_sql(
            requests_cte + load_sql_specifications()[name].removeprefix("WITH"),
            data_dir,
        ).to_pylist()

    validated = run_spec("validate_customer_requests") + run_spec(
        "validate_order_requests"
    )
    is_valid_by_id = {row["request_id"]: row["is_valid"] for row in validated}
    write_requests = [
        row
        for row in run_spec("parsed_requests")
        if row["request_id"] in is_valid_by_id
    ]
    return [
        row | {"is_valid": is_valid_by_id[row["request_id"]]} for row in write_requests
    ]


def apply_writes_sequentially(
    data_dir: str, source="api_requests", cutoffs=()
) -> tuple[list, dict]:
    """Apply writes one by one; return the outcomes sorted by request ID and the final customers."""

    def make_id_sequence(table_name: str, id_column: str):
        return count(
            run_sql(f"SELECT max({id_column}) + 1 FROM {table_name}", data_dir)[0][
                0
            ].as_py()
        )

    initial_rows = run_sql("FROM shop_customers", data_dir).to_pylist()
    customers_by_id = {row["customer_id"]: row for row in initial_rows}
    email_counts = Counter(r["email"] for r in initial_rows)
    customer_ids = make_id_sequence("shop_customers", "customer_id")
    audit_ids = make_id_sequence("action_log", "id")
    order_ids = make_id_sequence("shop_orders", "order_id")
    created_ids = {}
    outcomes = []
    queues = {}
    for request in sorted(
        get_validated_writes(data_dir, source), key=itemgetter("request_id")
    ):
        queues.setdefault(
            1 + sum(request["received_at"] >= cutoff for cutoff in cutoffs), []
        ).append(request)

    def handle_request(
        request: dict, customer_id: int | None
    ) -> tuple[int, int | None]:
        is_patch = request["method"] == "PUT"
        if request["refusal"] or not request["is_valid"]:
            return request["refusal"] or 422, None
        if request["resource"] == "orders":
            return 400 if customer_id is None else 201, customer_id
        if is_patch and customer_id is None:
            return 404, None
        old = customers_by_id[customer_id] if is_patch else dict.fromkeys(FIELDS)
        new = old | json.loads(request["body"])
        if new["email"] != old["email"] and email_counts[new["email"]]:
            return 409, None
        email_counts.update([new["email"]])
        email_counts.subtract([old["email"]])
        if not is_patch:
            customer_id = created_ids[request["request_id"]] = next(customer_ids)
        customers_by_id[customer_id] = new
        return 200 if is_patch else 201, customer_id

    for queue_no, queue in sorted(queues.items()):
        existing_ids = {key: key for key in customers_by_id}
        for request in queue:
            id_match = existing_ids.get(request["customer_id"])
            ref_match = created_ids.get(request["ref"])
            status, affected_id = handle_request(
                request, id_match if request["ref"] is None else ref_match
            )
            is_order_created = status == 201 and request["resource"] == "orders"
            outcomes.append(
                {
                    "request_id": request["request_id"],
                    "queue_no": queue_no,
                    "status_code": status,
                    "customer_id": affected_id,
                    "order_id": next(order_ids) if is_order_created else None,
                    "audit_id": next(audit_ids) if status < 300 else None,
                }
            )
    final_customers = {
        key: tuple(row[field] for field in FIELDS)
        for key, row in customers_by_id.items()
    }
    return sorted(outcomes, key=itemgetter("request_id")), final_customers
