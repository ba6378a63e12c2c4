"""The firm's business constants: id ranges, lookups, pay rates and fee rates."""

from dataclasses import dataclass
from decimal import Decimal

# First value of each generated id sequence.
FIRST_STATE_ID = 1
FIRST_INVESTOR_ID = 2001
FIRST_CALL_ID = 4001
FIRST_STOCK_SPOT_ID = 5000
FIRST_EXCHANGE_RATE_ID = 9000

# International dialling codes of the countries that the firm serves.
DIALLING_CODES = {
    "Israel": "972",
    "France": "33",
    "Spain": "34",
    "Germany": "49",
    "Greece": "30",
    "USA": "1",
    "England": "44",
}

# Country name aliases that appear only in the sign-up feed.
SIGN_UP_COUNTRY_ALIASES = {"Israeli": "Israel"}

# E-mail providers that are approved whether or not an investor uses them.
EXTRA_EMAIL_PROVIDERS = ("grazi",)

# Stock type with separate pay and fee rates.
BLUE_CHIP = "Blue Chip Stock"

# Maximum expected length of a warehouse text column. Longer values are reported, never truncated.
MAX_TEXT_LENGTH = 50


@dataclass(frozen=True)
class Tariff:
    """Broker pay rates and investor fee rates. Rates have at most four decimal places."""

    base_pay: Decimal = Decimal("100")
    blue_chip_pay_rate: Decimal = Decimal("0.01")
    other_pay_rate: Decimal = Decimal("0.5")
    blue_chip_fee_rate: Decimal = Decimal("0.0025")
    other_fee_rate: Decimal = Decimal("0.005")
    shekel_fee_rate: Decimal = Decimal("0.02")
    euro_fee_rate: Decimal = Decimal("0.01")


STANDARD_TARIFF = Tariff()
