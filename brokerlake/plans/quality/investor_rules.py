"""Validation rules for investor insert requests: an approved email provider and the correct dialling code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.contacts import extract_email_provider, extract_phone_prefix
from brokerlake.functions.text import parse_integer
from brokerlake.operators.joins import lookup
from brokerlake.plans.warehouse.investors import with_states
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import APPROVED_EMAIL_PROVIDERS, DIM_STATE


def with_email_error(requests: DataFrame, approved_providers: DataFrame) -> DataFrame:
    """Add `provider` and `email_fault`: `malformed`, `not_approved`, or null. A null email is valid."""
    with_provider = requests.withColumn("provider", extract_email_provider("email"))
    error = F.when(F.isnull("provider"), "malformed").when(
        F.isnull("_approved"), "not_approved"
    )
    return (
        lookup(
            with_provider,
            approved_providers.withColumn("_approved", F.lit(True)),
            "provider",
        )
        .withColumn("email_fault", F.when(F.isnotnull("email"), error))
        .drop("_approved")
    )


def with_phone_error(requests: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Add the country's columns and `phone_fault`: `unknown_country`, `no_code`, `wrong_code`, or null.

    Dialling codes are compared as integers. A null phone is valid, but a missing country is always an error.
    """
    prefix = extract_phone_prefix("phone")
    error = (
        F.when(F.isnull("state_id"), "unknown_country")
        .when(F.isnull("phone"), None)
        .when(prefix.isNull(), "no_code")
        .when(~prefix.eqNullSafe(parse_integer("phone_code")), "wrong_code")
    )
    return with_states(requests, dim_state).withColumn("phone_fault", error)


def with_validation_errors(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add both `email_fault` and `phone_fault`."""
    email_validated = with_email_error(requests, warehouse[APPROVED_EMAIL_PROVIDERS])
    return with_phone_error(email_validated, warehouse[DIM_STATE])


def is_valid_request() -> Column:
    """Return a predicate that is true for rows from `with_validation_errors` that have no errors."""
    return F.isnull("email_fault") & F.isnull("phone_fault")
