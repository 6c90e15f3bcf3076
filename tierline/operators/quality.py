"""Declarative data quality checks, reporting and quality gate enforcement."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.totals import sum_counts
from tierline.scale.joins import join_dimension, union_by_name

PASS, FAIL = "PASS", "FAIL"
CRITICAL = "critical"

# Operational schema constraints: non-null columns, maximum lengths and positive values.
REQUIRED_COLUMNS = {
    "customers": ("customer_id", "name", "created_at"),
    "orders": (
        "order_id",
        "customer_id",
        "product_name",
        "quantity",
        "amount",
        "order_date",
        "created_at",
    ),
}
MAX_LENGTHS = {"name": 200, "email": 255, "phone": 30, "city": 120, "product_name": 200}
POSITIVE_COLUMNS = ("quantity", "amount")


@dataclass(frozen=True)
class RowCheck:
    """Counts the rows of ``entity`` that match the SQL predicate ``failing``."""

    name: str
    entity: str
    failing: str
    severity: str = CRITICAL


@dataclass(frozen=True)
class UniqueCheck:
    """Counts the values of ``key`` that are duplicated, treating null as a single value."""

    name: str
    entity: str
    key: str
    severity: str = CRITICAL

    def failures(self, count_rows: Callable[[str], Column]) -> Column:
        """Return the failure count for one key value, given its row count in each entity."""
        return (count_rows(self.entity) > 1).cast("bigint")


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Counts the rows whose ``key`` is null or missing from the ``parent`` entity."""

    name: str
    entity: str
    key: str
    parent: str
    severity: str = CRITICAL

    def failures(self, count_rows: Callable[[str], Column]) -> Column:
        """Return the failure count for one key value, given its row count in each entity."""
        is_orphan = F.isnull(self.key) | (count_rows(self.parent) == 0)
        return F.when(is_orphan, count_rows(self.entity))


Check = RowCheck | UniqueCheck | ForeignKeyCheck

STANDARD_CHECKS: tuple[Check, ...] = (
    RowCheck("email_not_null", "customers", failing="email IS NULL"),
    UniqueCheck("customer_id_unique", "customers", key="customer_id"),
    RowCheck("amount_positive", "orders", failing="amount <= 0"),
    ForeignKeyCheck(
        "order_customer_exists", "orders", key="customer_id", parent="customers"
    ),
)


class QualityGateError(RuntimeError):
    """Raised when critical checks fail. ``checks`` holds their names."""

    def __init__(self, checks: Sequence[str]):
        super().__init__(f"The quality gate is closed by: {', '.join(checks)}")
        self.checks = tuple(checks)


def run_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Run the checks and return one report row per check.

    Checks on the same key share one scan per entity and one shuffle of pre-aggregated counts, so
    hot keys do not cause skew. Row checks are evaluated during the first scan of their entity.
    """
    for check in checks:
        if missing := _required_entities(check) - tables.keys():
            raise ValueError(f"The check {check.name} needs the table {min(missing)}")
    pending_row_checks = [check for check in checks if isinstance(check, RowCheck)]
    key_checks = [check for check in checks if not isinstance(check, RowCheck)]
    results = []
    for key in dict.fromkeys(check.key for check in key_checks):
        batch = [check for check in key_checks if check.key == key]
        scanned_entities = set().union(*map(_required_entities, batch))
        batch += [
            check for check in pending_row_checks if check.entity in scanned_entities
        ]
        pending_row_checks = [
            check
            for check in pending_row_checks
            if check.entity not in scanned_entities
        ]
        results.append(_run_combined_checks(tables, batch, [key]))
    if pending_row_checks:
        results.append(_run_combined_checks(tables, pending_row_checks, []))
    return union_by_name(*results).select(F.inline("results"))


def _required_entities(check: Check) -> set[str]:
    return (
        {check.entity, check.parent}
        if isinstance(check, ForeignKeyCheck)
        else {check.entity}
    )


def _run_combined_checks(
    tables: Mapping[str, DataFrame], checks: list[Check], keys: list[str]
) -> DataFrame:
    def flag_rows(entity: str) -> DataFrame:
        flags = [
            F.expr(check.failing).alias(f"_check_{index}")
            for index, check in enumerate(checks)
            if isinstance(check, RowCheck) and check.entity == entity
        ]
        return tables[entity].select(*keys, F.lit(entity).alias("_entity"), *flags)

    def count_failures(column: str, check: Check) -> Column:
        if isinstance(check, RowCheck):
            return F.count_if(column)
        return check.failures(lambda entity: F.count_if(F.col("_entity") == entity))

    checks_by_column = {f"_check_{index}": check for index, check in enumerate(checks)}
    flagged = union_by_name(
        *map(flag_rows, sorted(set().union(*map(_required_entities, checks))))
    )
    counts = [
        count_failures(column, check).alias(column)
        for column, check in checks_by_column.items()
    ]
    counts_per_key = flagged.groupBy(*keys).agg(*counts)
    results = [
        _build_check_result(check, sum_counts(column))
        for column, check in checks_by_column.items()
    ]
    return counts_per_key.agg(F.array(*results).alias("results"))


def _build_check_result(check: Check, failed_records: Column) -> Column:
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.entity).alias("entity"),
        failed_records.alias("failed_records"),
        F.when(failed_records == 0, PASS).otherwise(FAIL).alias("status"),
        F.lit(check.severity).alias("severity"),
    )


def has_passed() -> Column:
    """Whether a report row passed."""
    return F.col("status") == PASS


def has_failed() -> Column:
    """Whether a report row failed."""
    return F.col("status") == FAIL


def is_blocking() -> Column:
    """Whether a report row is a critical failure that fails the quality gate."""
    return has_failed() & (F.col("severity") == CRITICAL)


def enforce_gate(report: DataFrame) -> None:
    """Raise ``QualityGateError`` if any critical check failed in a single run's report."""
    blocking_checks = report.where(is_blocking()).select("check_name").collect()
    if blocking_checks:
        raise QualityGateError(sorted(row.check_name for row in blocking_checks))


def compute_pass_ratio(report: DataFrame) -> DataFrame:
    """Return one row with the fraction of checks that passed (0 to 1), null for an empty report."""
    return report.agg(
        F.try_divide(F.count_if(has_passed()), F.count("*")).alias("dq_pass_ratio")
    )


def check_source_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate operational schema constraints, per column and rule."""
    checks = []
    for entity, df in tables.items():
        for column in df.columns:
            if column in REQUIRED_COLUMNS[entity]:
                checks.append(
                    RowCheck(f"{column}.not_null", entity, f"{column} IS NULL")
                )
            if column in MAX_LENGTHS:
                too_long = f"length({column}) > {MAX_LENGTHS[column]}"
                checks.append(RowCheck(f"{column}.max_length", entity, too_long))
            if column in POSITIVE_COLUMNS:
                checks.append(RowCheck(f"{column}.positive", entity, f"{column} <= 0"))
    return run_checks(tables, checks).select(
        "entity",
        F.substring_index("check_name", ".", 1).alias("column_name"),
        F.substring_index("check_name", ".", -1).alias("rule"),
        "failed_records",
        "status",
    )


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows whose ``key`` is null or has no matching parent, keeping duplicates."""
    parent_keys = parents.select(key).distinct()
    return join_dimension(children, parent_keys, key, "left_anti").select(
        *children.columns
    )
