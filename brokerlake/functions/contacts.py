"""Parsing and normalization of email addresses, phone numbers and countries."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from brokerlake.functions.text import parse_integer, normalize_text, matches_name
from brokerlake.rules import DIALLING_CODES, SIGN_UP_COUNTRY_ALIASES

MIN_IDENTIFYING_DIGITS = 7


def extract_email_provider(email: Column | str) -> Column:
    """Return the normalized text between `@` and the next dot, or null if there is none."""
    return F.nullif(
        normalize_text(F.regexp_extract(email, r"@([^.@]*)\.", 1)), F.lit("")
    )


def email_match_key(email: Column | str) -> Column:
    """Return the email lowercased and without spaces for use as a match key, or null if it has no `@`."""
    return F.when(F.contains(email, F.lit("@")), F.lower(F.replace(email, F.lit(" "))))


def phone_match_key(phone: Column | str) -> Column:
    """Return the digits of a phone number for use as a match key, or null if there are too few to identify a person."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_IDENTIFYING_DIGITS, digits)


def extract_phone_prefix(phone: Column | str) -> Column:
    """Return the integer before the first dash, or null if there is none. Both `0033-1` and `+33-1` give 33."""
    return F.when(
        F.contains(phone, F.lit("-")), parse_integer(F.substring_index(phone, "-", 1))
    )


def to_international_phone(
    local_phone: Column | str, country: Column | str, country_code: Column | str
) -> Column:
    """Format a local number as `code-number`, removing the leading zero and dash from Israeli numbers (`0xx-...`)."""
    number = F.coalesce(local_phone, F.lit(""))
    israeli_number = F.concat(F.substring(number, 2, 2), F.substr(number, F.lit(5)))
    return F.concat(
        country_code,
        F.lit("-"),
        F.when(matches_name(country, "Israel"), israeli_number).otherwise(number),
    )


def dialling_code(country: Column | str) -> Column:
    """Return a country's dialling code. Unmapped countries fall back to their name, which matches no phone prefix."""
    return _map_name(country, DIALLING_CODES)


def resolve_sign_up_country(country: Column | str) -> Column:
    """Map a country alias from the sign-up feed to its canonical name."""
    return _map_name(country, SIGN_UP_COUNTRY_ALIASES)


def _map_name(name: Column | str, mapping: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(F.when(matches_name(name, key), value) for key, value in mapping.items()),
        name
    )
