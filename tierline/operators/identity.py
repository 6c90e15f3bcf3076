"""Identity resolution: find accounts that likely belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions import text
from tierline.runtime import materialize
from tierline.scale.components import connected_components
from tierline.scale.joins import join_dimension

MIN_PHONE_DIGITS = 7


def find_shared_emails(customers: DataFrame) -> DataFrame:
    """Return customers that share an email, with the email's account count and lowest customer ID."""
    customer_emails = customers.select("customer_id", "email")
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(
            F.count("*").alias("holders"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .where("holders > 1")
    )
    return join_dimension(customer_emails, shared_emails, "email", "inner").select(
        "customer_id", "email", "holders", "first_customer_id"
    )


def build_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared emails or phone numbers.

    To avoid generating account pairs, each shared value is represented by its lowest customer ID
    (its hub). Only accounts that share both their email and their phone can connect two hubs, so
    only those become graph edges.
    """
    email = text.normalize_email("email")
    phone = text.digits_only("phone")
    valid_contacts = F.array(
        F.when(text.is_valid_stored_email(email), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    contacts = customers.select(
        "customer_id", F.explode(valid_contacts).alias("contact")
    ).dropna()
    hubs = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("hub"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    linked_accounts = materialize(
        join_dimension(contacts, hubs, "contact", "inner")
        .groupBy("customer_id")
        .agg(F.min("hub").alias("a"), F.max("hub").alias("b")),
        "linked-accounts",
    )

    components = connected_components(linked_accounts).withColumnRenamed("node", "a")
    members = join_dimension(linked_accounts, components, "a").select(
        "customer_id", F.coalesce("component", "a").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    group_assignments = join_dimension(members, groups, "component", "inner")
    return customers.join(group_assignments, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
