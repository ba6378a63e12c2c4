"""Conform the two investor feeds, and build the lookup tables derived from past investors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.contacts import (
    dialling_code,
    extract_email_provider,
    to_international_phone,
    resolve_sign_up_country,
)
from brokerlake.functions.text import normalize_text, split_full_name
from brokerlake.operators.joins import lookup
from brokerlake.operators.numbering import (
    next_id,
    add_row_number_by_key,
    add_row_number,
)
from brokerlake.rules import EXTRA_EMAIL_PROVIDERS, FIRST_INVESTOR_ID, FIRST_STATE_ID

STATUS_PAST = "past"
STATUS_NEW = "new"

_CODE_POINT_UPPER_BOUND = 0x110000


def email_providers(past_investors: DataFrame) -> DataFrame:
    """Return the email provider allow-list: those used by past investors, plus the manually approved ones."""
    used = past_investors.select(extract_email_provider("email").alias("provider"))
    extra = past_investors.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(EXTRA_EMAIL_PROVIDERS)))
    )
    return used.union(extra).distinct().dropna()


def states(past_investors: DataFrame) -> DataFrame:
    """Return one row per country and currency, with a `state_id` and the spelling from its earliest investor."""
    deduplicated = past_investors.groupBy(
        normalize_text("state").alias("_state"), normalize_text("cur").alias("_cur")
    ).agg(
        F.rtrim(F.min_by("state", "num")).alias("state_name"),
        F.rtrim(F.min_by("cur", "num")).alias("cur"),
    )
    first_code_point = F.coalesce(F.ascii("_state"), F.lit(_CODE_POINT_UPPER_BOUND))
    sort_order = [F.asc_nulls_last("_state"), F.asc_nulls_last("_cur")]
    numbered = add_row_number(
        deduplicated, "state_id", sort_order, [first_code_point], FIRST_STATE_ID
    )
    return numbered.withColumn("phone_code", dialling_code("state_name"))


def with_states(investors: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Add the `dim_state` columns for the country in `state`, using the first row if a country has several.

    That row is selected by currency, which matches `state_id` order, so that jobs that do not need `state_id`
    can skip the id assignment.
    """
    currency_order = F.struct(F.isnull("cur"), normalize_text("cur"))
    countries = dim_state.groupBy(normalize_text("state_name").alias("_country")).agg(
        *(F.min_by(name, currency_order).alias(name) for name in dim_state.columns)
    )
    return lookup(
        investors.withColumn("_country", normalize_text("state")), countries, "_country"
    ).drop("_country")


def union_investor_feeds(
    past_investors: DataFrame, new_investors: DataFrame
) -> DataFrame:
    """Union both feeds into one schema. Past investors keep their ids, and sign-ups get the next ids in feed order."""
    past = past_investors.withColumnsRenamed({"num": "inv_id"}).withColumn(
        "curr_status", F.lit(STATUS_PAST)
    )
    new = (
        add_row_number_by_key(
            new_investors,
            "inv_id",
            "seq_no",
            next_id(past_investors, "num", FIRST_INVESTOR_ID),
        )
        .withColumnsRenamed({"investor_name": "name", "income": "annual_salary"})
        .withColumns(
            {
                "state": resolve_sign_up_country("state"),
                "curr_status": F.lit(STATUS_NEW),
            }
        )
    )
    columns = [
        "inv_id",
        "name",
        "email",
        "state",
        F.col("phone").alias("raw_phone"),
        "annual_salary",
        "curr_status",
    ]
    return past.select(columns).union(new.select(columns))


def with_phones(investors: DataFrame) -> DataFrame:
    """Add `phone` in international format. It is derived from `raw_phone`, so reruns never add the prefix twice."""
    is_local_number = (F.col("curr_status") == STATUS_NEW) & F.isnotnull("state_id")
    international_phone = to_international_phone(
        "raw_phone", "state_name", "phone_code"
    )
    return investors.withColumn(
        "phone",
        F.when(is_local_number, international_phone).otherwise(F.col("raw_phone")),
    )


def conform_investors(
    past_investors: DataFrame, new_investors: DataFrame, dim_state: DataFrame
) -> DataFrame:
    """Return one cleaned row per row of either feed, without deduplicating or rejecting any."""
    investors = with_states(
        union_investor_feeds(past_investors, new_investors), dim_state
    )
    return with_phones(investors).withColumns(split_full_name("name"))
