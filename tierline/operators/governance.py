"""Access control: column masks, a row filter on city, layer grants and access log audits.

Apache Spark enforces no grants, so these are transformations, not a security boundary: anyone who
can read the stored files sees unmasked values. Expose the governed views instead of the tables.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.sql_text import quoted
from tierline.sources import tables

ADMINS, ENGINEERS, ANALYSTS = GROUPS = ("admins", "data_engineers", "analysts")

# Each mask is a SQL expression over its column. A malformed value yields null, never an error.
CONTACT_MASKS = {
    "email": "'***@' || get(split(email, '@'), 1)",
    "phone": "'******' || right(phone, 4)",
}


@dataclass(frozen=True)
class Policy:
    """Column masking and row filtering by city, from which privileged groups are exempt."""

    privileged_groups: tuple[str, ...] = (ADMINS, ENGINEERS)
    visible_cities: tuple[str, ...] = ("Chennai", "Bangalore", "Hyderabad")
    masks: Mapping[str, str] = field(default_factory=CONTACT_MASKS.copy)

    def is_privileged(self, groups: Collection[str]) -> bool:
        """Return whether a caller in ``groups`` is exempt from the policy."""
        return not set(groups).isdisjoint(self.privileged_groups)

    def row_filter(self, city: Column, groups: Collection[str]) -> Column:
        """Return whether a caller in ``groups`` may see a row with this city."""
        return (
            F.lit(True)
            if self.is_privileged(groups)
            else city.isin(list(self.visible_cities))
        )

    def mask(self, df: DataFrame, groups: Collection[str] = ()) -> DataFrame:
        """Apply the masks to any matching columns of ``df``, unless the caller is privileged."""
        if self.is_privileged(groups):
            return df
        column_names = {column.lower() for column in df.columns}
        return df.withColumns(
            {
                name: F.expr(mask)
                for name, mask in self.masks.items()
                if name.lower() in column_names
            }
        )

    def govern(self, df: DataFrame, groups: Collection[str]) -> DataFrame:
        """Apply the row filter and column masks for a caller in ``groups``."""
        return self.mask(df.where(self.row_filter(F.col("city"), groups)), groups)

    def create_view(
        self, df: DataFrame, name: str, groups: Collection[str]
    ) -> DataFrame:
        """Register the filtered and masked rows as a temporary view and return it."""
        self.govern(df, groups).createOrReplaceTempView(name)
        return df.sparkSession.table(name)

    def query(self, table: str, columns: Sequence[str], groups: Collection[str]) -> str:
        """Build the query for a persistent view equivalent to applying ``govern`` to ``table``."""
        exempt = self.is_privileged(groups)
        masks = (
            {} if exempt else {name.lower(): mask for name, mask in self.masks.items()}
        )
        select_list = ", ".join(
            f"{masks.get(column.lower(), column)} AS {column}" for column in columns
        )
        return f"SELECT {select_list} FROM {table} WHERE {self._city_test(exempt)}"

    def _city_test(self, exempt: bool) -> str:
        city_list = ", ".join(map(quoted, self.visible_cities)) or "NULL"
        return "true" if exempt else f"city IN ({city_list})"

    def register_functions(
        self, spark: SparkSession, groups: Collection[str] = ()
    ) -> None:
        """Register ``mask_email``, ``mask_phone`` and ``city_row_filter`` in SQL for the caller."""
        exempt = self.is_privileged(groups)
        for column, mask in self.masks.items():
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION mask_{column}({column} STRING) "
                f"RETURNS STRING RETURN {column if exempt else mask}"
            )
        spark.sql(
            "CREATE OR REPLACE TEMPORARY FUNCTION city_row_filter(city STRING) "
            f"RETURNS BOOLEAN RETURN coalesce({self._city_test(exempt)}, false)"
        )


DEFAULT_POLICY = Policy()


@dataclass(frozen=True)
class Grant:
    """A group's privileges on a set of layers, to be granted or revoked.

    None is a wildcard that matches all layers or privileges, including unknown ones.
    """

    group: str
    layers: tuple[str, ...] | None = None
    privileges: tuple[str, ...] | None = None

    def covers(self, groups: Column, layer: Column, privilege: Column) -> Column:
        """Return whether an access matches. Expects a lowercase layer and an uppercase privilege."""
        matches = F.array_contains(groups, self.group)
        if self.layers is not None:
            matches &= layer.isin([name.lower() for name in self.layers])
        if self.privileges is not None:
            matches &= privilege.isin([name.upper() for name in self.privileges])
        return matches.eqNullSafe(True)


# Each group's privileges. Analysts have none on bronze, where contact details are unmasked.
STANDARD_GRANTS = (
    Grant(ADMINS),
    Grant(ENGINEERS, tables.LAYERS, ("USE SCHEMA", "SELECT", "MODIFY", "CREATE TABLE")),
    Grant(ANALYSTS, ("silver", "gold"), ("USE SCHEMA", "SELECT")),
)
STANDARD_REVOKES = (Grant(ANALYSTS, ("bronze",), ("SELECT",)),)
ANALYST_GOLD_ONLY_REVOKES = (
    *STANDARD_REVOKES,
    Grant(ANALYSTS, ("silver",), ("USE SCHEMA", "SELECT")),
)

CONTACT_TABLES = (
    tables.BRONZE_CUSTOMERS,
    tables.CUSTOMERS,
    tables.CUSTOMERS_QUARANTINE,
)
MASKED_TABLES = (tables.CUSTOMERS,)


def evaluate_access_attempts(
    accesses: DataFrame,
    grants: Sequence[Grant] = STANDARD_GRANTS,
    revokes: Sequence[Grant] = STANDARD_REVOKES,
) -> DataFrame:
    """Add each attempt's ``layer``, and whether any of the caller's groups ``allowed`` it.

    A revoke cancels only its own group's grants and does not affect a caller's other groups.
    """
    layer = F.lower(F.substring_index("table_name", ".", 1))
    access = F.col("member_of"), layer, F.upper("privilege")
    allowed = F.lit(False)
    for grant in grants:
        grant_applies = grant.covers(*access)
        for revoke in revokes:
            if revoke.group == grant.group:
                grant_applies &= ~revoke.covers(*access)
        allowed |= grant_applies
    return accesses.withColumns({"layer": layer, "allowed": allowed})


def compute_revoke_impact(
    accesses: DataFrame, grants: Sequence[Grant], revokes: Sequence[Grant]
) -> DataFrame:
    """Count distinct attempts per user and layer, and those allowed before and after ``revokes``.

    ``last_lost_at`` is the time of the latest previously allowed attempt that would be denied.
    """
    baseline = evaluate_access_attempts(accesses, grants, ()).withColumnRenamed(
        "allowed", "was_allowed"
    )
    newly_denied_at = F.when(
        F.col("was_allowed") & ~F.col("allowed"), F.col("accessed_at")
    )
    return (
        evaluate_access_attempts(baseline, grants, revokes)
        .select(
            "access_id", "accessed_at", "username", "layer", "was_allowed", "allowed"
        )
        .distinct()
        .groupBy("username", "layer")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("was_allowed").alias("allowed_before"),
            F.count_if("allowed").alias("allowed_after"),
            F.max(newly_denied_at).alias("last_lost_at"),
        )
    )


def summarize_pii_reads(
    accesses: DataFrame,
    grants: Sequence[Grant] = STANDARD_GRANTS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count unmasked, masked and denied reads per user and table containing PII."""
    table = F.lower("table_name")
    reads = accesses.where(
        (F.upper("privilege") == "SELECT") & table.isin(*CONTACT_TABLES)
    )
    exempt = F.arrays_overlap(
        "member_of", F.lit(list(policy.privileged_groups))
    ).eqNullSafe(True)
    read_type = (
        F.when(~F.col("allowed"), "denied")
        .when(table.isin(*MASKED_TABLES) & ~exempt, "masked")
        .otherwise("clear")
    )
    return (
        evaluate_access_attempts(reads, grants)
        .withColumns({"table_name": table, "kind": read_type})
        .select("access_id", "accessed_at", "username", "table_name", "kind")
        .distinct()
        .groupBy("username", "table_name")
        .agg(
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}_reads")
                for name in ("clear", "masked", "denied")
            ],
            F.min("accessed_at").alias("first_at"),
            F.max("accessed_at").alias("last_at"),
        )
    )
