"""Unit tests for the column expressions. Email addresses, phone numbers and malformed values are synthetic."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from brokerlake.functions import contacts, text, trades
from tests.building import make_df


@pytest.fixture
def check(spark):
    """Assert that an expression over the string column `x` maps each input to the expected output."""

    def assert_outputs(expression, expected: dict) -> None:
        input_df = make_df(spark, "x string", [(value,) for value in expected])
        assert dict(input_df.select("x", expression).collect()) == expected

    return assert_outputs


def test_normalize_text_lowercases_and_trims_only_trailing_spaces(check):
    check(
        text.normalize_text("x"),
        {"ÉMile  ": "émile", " A  b": " a  b", "a\t": "a\t", "a ": "a ", None: None},
    )


def test_parse_integer_accepts_ascii_digits_with_optional_sign_and_padding(check):
    invalid_cases = dict.fromkeys(
        ["1.0", "1e3", "7\t", "7\n", "٣", "1 2", "-", "", "9" * 19, None]
    )
    check(
        text.parse_integer("x"),
        {" +007 ": 7, "-12": -12, "9" * 18: 10**18 - 1, **invalid_cases},
    )


def test_full_name_splits_on_first_space(check):
    expected = {
        "Ann de la Rue ": ["Ann", "de la Rue"],
        "Ann  Lee": ["Ann", " Lee"],
        "Ann ": ["Ann", None],
        " Ann": ["", "Ann"],
        " ": ["", None],
        None: [None, None],
    }
    parts = text.split_full_name("x")
    check(F.array(*parts.values()), expected)
    check(
        text.build_full_name(**parts),
        {name: name and name.rstrip(" ") for name in expected},
    )


def test_email_provider_is_extracted_between_at_sign_and_next_dot(check):
    no_provider_cases = dict.fromkeys(
        ["nobody", "a.b@nodot", "a@.example", "a@ .example", None]
    )
    check(
        contacts.extract_email_provider("x"),
        {
            "a.b@Post.co.example": "post",
            "a@b@Mail .example": "mail",
            **no_provider_cases,
        },
    )


def test_phone_prefix_is_integer_before_first_dash(check):
    check(
        contacts.extract_phone_prefix("x"),
        {"0033-1": 33, " +33 -1-2": 33, "331": None, "-33-1": None, "x-1": None},
    )


def test_international_phone_strips_leading_zero_and_dash_for_israel(check):
    israeli_phone = contacts.to_international_phone("x", F.lit("ISRAEL"), F.lit("972"))
    check(israeli_phone, {"055-5123": "972-555123", "05": "972-5", None: "972-"})
    check(
        contacts.to_international_phone("x", F.lit("Spain"), F.lit("34")),
        {"055-5123 ": "34-055-5123 ", None: "34-"},
    )


def test_dialling_code_falls_back_to_country_name(check):
    check(
        contacts.dialling_code("x"),
        {"usa": "1", "England": "44", "Japan": "Japan", None: None},
    )


def test_match_keys_require_at_sign_or_seven_digits(check):
    check(
        contacts.email_match_key("x"),
        {" A b@X.example": "ab@x.example", "unknown": None},
    )
    check(contacts.phone_match_key("x"), {"+1-555 0123": "15550123", "972-55": None})


def test_parse_trade_amount_drops_sign_and_rejects_malformed_values(check):
    valid_amounts = {
        "512.4$": Decimal("512.4"),
        " -27 ": 27,
        "9" * 14 + ".9999": Decimal("9" * 14 + ".9999"),
    }
    malformed = ["1,200$", "--40", "+4", "$4", "4.", "1.23456", "9" * 15, "4\n", ""]
    check(
        trades.parse_trade_amount("x"),
        {**valid_amounts, **dict.fromkeys([*malformed, None])},
    )
    check(
        trades.is_malformed("x"),
        {
            **dict.fromkeys([*valid_amounts, None], False),
            **dict.fromkeys(malformed, True),
        },
    )


def test_parse_trade_side_uses_sign_even_for_malformed_values(check):
    check(
        trades.parse_trade_side("x"),
        {" -4": "sold", "--": "sold", "4-": "purchased", "": "purchased", None: None},
    )


def test_cost_rounds_half_up_and_is_null_on_overflow(check):
    amount = F.col("x").cast("decimal(18,4)")
    check(
        trades.cost_of_shares(amount, F.lit(Decimal("0.5"))),
        {"0.0001": Decimal("0.0001")},
    )
    check(
        trades.cost_of_shares(amount, F.lit(Decimal("1000"))),
        {"9" * 13: 10**16 - 1000, "9" * 14: None},
    )


def test_shares_round_half_up_and_are_null_for_zero_price(check):
    shares = trades.traded_shares(
        F.lit(1).cast("decimal(20,4)"), F.col("x").cast("decimal(12,4)")
    )
    check(
        shares,
        {
            "3": Decimal("0.333333"),
            "2000000": Decimal("0.000001"),
            "2000000.0001": 0,
            "0": None,
        },
    )


def test_shares_are_exact_across_magnitudes_and_near_rounding_midpoints(spark):
    rng, pairs = random.Random(0), []
    for _ in range(5000):
        price = rng.randrange(1, 10 ** rng.randint(1, 12))
        unscaled_shares = rng.randrange(10 ** rng.randint(1, 20))
        midpoint_cost = min((2 * unscaled_shares + 1) * price // 2_000_000, 10**19)
        cost = rng.choice([1, 1, -1]) * (
            midpoint_cost + rng.choice([-1, 0, 1, rng.randrange(10**6)])
        )
        pairs.append((Decimal(cost).scaleb(-4), Decimal(price).scaleb(-4)))
    trades_df = make_df(spark, "cost decimal(20,4), price decimal(12,4)", pairs)
    shares_col = trades.traded_shares(F.col("cost"), F.col("price"))
    with localcontext() as ctx:
        ctx.prec = 60
        for cost, price, shares in trades_df.select("*", shares_col).collect():
            assert shares == (cost / price).quantize(Decimal("0.000001"), ROUND_HALF_UP)
