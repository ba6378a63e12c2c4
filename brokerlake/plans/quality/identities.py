"""Identity resolution for investor records, matching on email address and phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.contacts import email_match_key, phone_match_key
from brokerlake.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from brokerlake.operators.joins import lookup
from brokerlake.plans.warehouse.investors import STATUS_NEW, STATUS_PAST
from brokerlake.sources.scratch import materialize


def find_returning_investors(dim_investor: DataFrame) -> DataFrame:
    """Match sign-ups to the earliest past investor with the same email or phone, and report which field matched."""
    contacts = _normalize_contacts(dim_investor)
    past_investors, sign_ups = (
        contacts.filter(F.col("curr_status") == status)
        for status in (STATUS_PAST, STATUS_NEW)
    )
    for join_key in ("email", "phone"):
        sign_ups = lookup(
            sign_ups,
            past_investors.groupBy(join_key).agg(
                F.min("inv_id").alias(f"by_{join_key}")
            ),
            join_key,
        )
    email_match_id = F.col("by_email")
    phone_match_id = F.col("by_phone")
    earliest_id = F.least(email_match_id, phone_match_id)
    matched_on = (
        F.when(email_match_id == phone_match_id, "both")
        .when(email_match_id == earliest_id, "email")
        .otherwise("phone")
    )
    return sign_ups.select(
        "inv_id", earliest_id.alias("past_inv_id"), matched_on.alias("matched_on")
    ).dropna()


def cluster_by_shared_contacts(dim_investor: DataFrame) -> DataFrame:
    """Return each investor with the lowest id and the size of their connected component of shared contacts."""
    contacts = materialize(
        _normalize_contacts(dim_investor).withColumnRenamed("inv_id", "node")
    )
    # Emails contain an `@` and phones contain only digits, so the two key types cannot collide.
    node_keys = contacts.select(
        "node", F.explode(F.array("email", "phone")).alias("key")
    ).dropna()
    components = connected_components(build_edges_by_shared_key(node_keys))
    components_with_size = lookup(
        components, components.groupBy("component").count(), "component"
    )
    return lookup(contacts, components_with_size, "node").select(
        F.col("node").alias("inv_id"),
        F.coalesce("component", "node").alias("cluster_id"),
        F.coalesce("count", F.lit(1)).alias("cluster_size"),
    )


def _normalize_contacts(dim_investor: DataFrame) -> DataFrame:
    return dim_investor.select(
        "inv_id",
        "curr_status",
        email_match_key("email").alias("email"),
        phone_match_key("phone").alias("phone"),
    )
