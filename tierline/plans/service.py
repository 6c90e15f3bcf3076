"""Batch jobs that process a queue of service API requests.

Write jobs update the persistent tables in the warehouse's ``service`` layer, which are seeded from
the operational tables in the input directory. They are idempotent: requests that already have an
outcome are skipped and left out of the results, so replaying a queue changes nothing.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tierline.operators import addresses, lookups, requests, writes
from tierline.operators.lookups import PAGE_SIZE
from tierline.plans.service_store import ServiceStore
from tierline.runtime import run_concurrently, materialize, materialize_partitioned
from tierline.scale.joins import union_by_name
from tierline.sources.inputs import read_input, read_inputs, read_optional_input
from tierline.sources.tables import (
    ACTION_LOG,
    LOGGED_REQUESTS,
    REQUEST_OUTCOMES,
    SERVICE_CUSTOMERS,
    SERVICE_ORDERS,
)
from tierline.sources.warehouse import Warehouse

_QUEUE_INPUTS = "api_requests", "app_users"
_OPERATIONAL_TABLES = SERVICE_CUSTOMERS, SERVICE_ORDERS, ACTION_LOG
_STATUS_COLUMNS = "request_id", "method", "resource", "status_code"


def authorize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each request comes from a known user whose role permits it."""
    queue, users = read_inputs(spark, data_dir, "api_requests", "app_users")
    decisions = requests.authorize(
        queue.drop("received_at", "customer_id", "body"), users
    )
    return decisions.select("request_id", "role", "status_code")


def validate_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all field rule violations in the body of each customer insert or patch."""
    queue = read_input(spark, data_dir, "api_requests")
    customer_writes = queue.where(
        requests.is_customer_insert() | requests.is_customer_patch()
    )
    validated = requests.validate_customers(
        customer_writes.select("request_id", "method", "body").distinct()
    )
    return validated.select(
        "request_id", "violations", requests.is_valid().alias("is_valid")
    )


def validate_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order insert's field rule violations, or its typed values if it is valid."""
    order_inserts = read_input(spark, data_dir, "api_requests").where(
        requests.is_order_insert()
    )
    bodies = order_inserts.select("request_id", "customer_id", "body").distinct()
    return requests.validate_orders(bodies).select(
        *("request_id", "violations", requests.is_valid().alias("is_valid")),
        *("quantity", "amount", "order_date"),
    )


def strict_email_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted email against the full address grammar and the cleansing pattern."""
    emails = requests.count_submitted_emails(
        read_input(spark, data_dir, "api_requests")
    )
    return addresses.compare_with_cleansing(addresses.validate_addresses(emails))


def lookup_customers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer for each requested ID, flagging unknown IDs."""
    return lookups.customers_by_id(
        *read_inputs(spark, data_dir, "api_requests", "shop_customers")
    )


def lookup_customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer for each email submitted in the requests."""
    queue, customers = read_inputs(spark, data_dir, "api_requests", "shop_customers")
    return lookups.customers_by_email(requests.count_submitted_emails(queue), customers)


def customer_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate all customers in a stable order so that any offset can be served."""
    return lookups.paginate(
        read_input(spark, data_dir, "shop_customers"), "customer_id", page_size
    )


def order_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate all orders in a stable order so that any offset can be served."""
    return lookups.paginate(
        read_input(spark, data_dir, "shop_orders"), "order_id", page_size
    )


def insert_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert the queued customers with sequential IDs and return each request's outcome."""
    queue, users = read_inputs(spark, data_dir, *_QUEUE_INPUTS)
    seeds = read_seed_tables(spark, data_dir, [SERVICE_CUSTOMERS])
    with ServiceStore.open(warehouse or Warehouse.scratch(spark), seeds) as store:
        prechecked = writes.precheck_customer_inserts(
            store.absent_from(REQUEST_OUTCOMES, queue), users
        )
        prechecked = materialize(prechecked.drop("sent"), "screened")
        decisions = writes.decide_customer_inserts(
            prechecked, store.read(SERVICE_CUSTOMERS)
        )
        with store.numbering(decisions, [SERVICE_CUSTOMERS]) as decisions_with_ids:
            committed = store.commit(
                decisions_with_ids, [SERVICE_CUSTOMERS, REQUEST_OUTCOMES]
            )
    return writes.build_request_outcomes(committed, writes.customer_record())


def insert_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert the queued orders with sequential IDs and return each request's outcome."""
    queue, users = read_inputs(spark, data_dir, *_QUEUE_INPUTS)
    seeds = read_seed_tables(spark, data_dir, [SERVICE_CUSTOMERS, SERVICE_ORDERS])
    with ServiceStore.open(warehouse or Warehouse.scratch(spark), seeds) as store:
        queue = store.absent_from(REQUEST_OUTCOMES, queue)
        decisions = writes.decide_order_inserts(
            queue, users, store.read(SERVICE_CUSTOMERS)
        )
        with store.numbering(decisions, [SERVICE_ORDERS]) as decisions_with_ids:
            committed = store.commit(
                decisions_with_ids, [SERVICE_ORDERS, REQUEST_OUTCOMES]
            )
    return writes.build_request_outcomes(committed, writes.order_record())


def patch_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the queued patches into the customers table in one batch and record their outcomes."""
    queue, users = read_inputs(spark, data_dir, *_QUEUE_INPUTS)
    seeds = read_seed_tables(spark, data_dir, [SERVICE_CUSTOMERS])
    with ServiceStore.open(warehouse or Warehouse.scratch(spark), seeds) as store:
        queue, customers = store.absent_from(REQUEST_OUTCOMES, queue), store.read(
            SERVICE_CUSTOMERS
        )
        prechecked = materialize(
            writes.precheck_patches(queue, users, customers), "screened"
        )
        decisions = writes.decide_patches(prechecked, customers)
        committed = store.commit(decisions, [SERVICE_CUSTOMERS, REQUEST_OUTCOMES])
        patch_counts = (
            committed.where(writes.is_accepted()).groupBy("customer_id").count()
        )
        patched_customers = store.read(SERVICE_CUSTOMERS).join(
            patch_counts, "customer_id", "left"
        )
    return patched_customers.fillna({"count": 0}).withColumnRenamed(
        "count", "patches_applied"
    )


def audit_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append an audit event for every login attempt and every write that the bulk jobs accept.

    An unprocessed write is logged with the outcome its job would produce if it ran now.
    """
    queue, users = read_inputs(spark, data_dir, *_QUEUE_INPUTS)
    seeds = read_seed_tables(spark, data_dir)
    with ServiceStore.open(warehouse or Warehouse.scratch(spark), seeds) as store:
        unlogged = store.absent_from(LOGGED_REQUESTS, queue)
        customers = store.read(SERVICE_CUSTOMERS)
        unprocessed = store.absent_from(REQUEST_OUTCOMES, unlogged)
        customer_inserts, patches, order_inserts = _precheck_writes(
            unprocessed, users, customers
        )
        prior_outcomes = store.outcomes().join(
            unlogged.select("request_id"), "request_id", "left_semi"
        )
        decisions = union_by_name(
            writes.decide_logins(unlogged, users),
            writes.decide_customer_inserts(customer_inserts, customers),
            writes.decide_patches(patches, customers),
            order_inserts,
        ).select(*prior_outcomes.drop("new_customer_id", "new_order_id").columns)
        with store.numbering(
            decisions, [SERVICE_CUSTOMERS, SERVICE_ORDERS]
        ) as expected_outcomes:
            with store.numbering(
                union_by_name(prior_outcomes, expected_outcomes), [ACTION_LOG]
            ) as decisions_with_ids:
                return writes.build_audit_events(
                    store.commit(decisions_with_ids, [ACTION_LOG, LOGGED_REQUESTS])
                )


def apply_write_requests(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply all queued writes as if run serially, persisting customers, orders and audit events."""
    queue, users = read_inputs(spark, data_dir, *_QUEUE_INPUTS)
    warehouse = warehouse or Warehouse.scratch(spark)
    return apply_queue(warehouse, queue, users, read_seed_tables(spark, data_dir))


def apply_queue(
    warehouse: Warehouse,
    queue: DataFrame,
    users: DataFrame,
    seeds: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Apply a queue's unprocessed writes in request ID order and return the status of each.

    A ``customer_id`` only matches customers that existed before this run. A ``customer_ref`` can
    also resolve to a customer created by an earlier request in the same run.
    """
    with ServiceStore.open(warehouse, seeds) as store:
        write_requests = queue.where(requests.is_write())
        queue = store.absent_from(REQUEST_OUTCOMES, write_requests)
        has_refs = "customer_ref" in queue.columns
        if has_refs:
            queue = writes.resolve_customer_refs(
                queue, store.outcomes(), profile=write_requests
            )
        queue = materialize_partitioned(queue, "queue", "resource", "method")
        if warehouse.exists(LOGGED_REQUESTS) and queue.isEmpty():
            return store.outcomes().limit(0).select(*_STATUS_COLUMNS)

        store.compact_customers()
        customers = store.read(SERVICE_CUSTOMERS)
        customer_inserts, patches, order_inserts = _precheck_writes(
            queue, users, customers
        )
        customer_writes = writes.decide_in_sequence(
            union_by_name(customer_inserts, patches), customers
        )
        if has_refs:
            decisions = _resolve_run_refs(
                store, materialize(customer_writes, "decided"), order_inserts
            )
        else:
            decisions = union_by_name(customer_writes, order_inserts)
        with store.numbering(decisions, _OPERATIONAL_TABLES) as decisions_with_ids:
            committed = store.commit(
                decisions_with_ids,
                [*_OPERATIONAL_TABLES, LOGGED_REQUESTS, REQUEST_OUTCOMES],
            )
    return committed.select(*_STATUS_COLUMNS)


def read_seed_tables(
    spark: SparkSession, data_dir: str, names: Collection[str] = _OPERATIONAL_TABLES
) -> dict[str, DataFrame]:
    """Read the seed data for the service tables in ``names``. The action log input is optional."""
    readers = {
        SERVICE_CUSTOMERS: lambda: read_input(spark, data_dir, "shop_customers"),
        SERVICE_ORDERS: lambda: read_input(spark, data_dir, "shop_orders"),
        ACTION_LOG: lambda: read_optional_input(spark, data_dir, "action_log"),
    }
    return {name: readers[name]() for name in names}


def _resolve_run_refs(
    store: ServiceStore, customer_writes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Union a run's materialized decisions and resolve references to the customers it creates.

    Only accepted inserts consume customer IDs, so only they are assigned IDs for this lookup.
    """
    accepted_inserts = customer_writes.where(
        requests.is_customer_insert() & writes.is_accepted()
    )
    with store.numbering(
        accepted_inserts.select(*_STATUS_COLUMNS), [SERVICE_CUSTOMERS]
    ) as inserts_with_ids:
        created = materialize(inserts_with_ids, "created")
    return writes.reject_unresolved_refs(
        writes.resolve_customer_refs(union_by_name(customer_writes, orders), created)
    )


def _precheck_writes(
    queue: DataFrame, users: DataFrame, customers: DataFrame
) -> list[DataFrame]:
    """Materialize prechecked customer inserts, prechecked patches and order insert decisions."""
    return run_concurrently(
        queue.sparkSession,
        lambda: materialize(writes.precheck_customer_inserts(queue, users), "screened"),
        lambda: materialize(
            writes.precheck_patches(queue, users, customers), "screened"
        ),
        lambda: materialize(
            writes.decide_order_inserts(queue, users, customers), "decided"
        ),
    )
