"""A brokerage dataset small enough to verify by hand. All people and contact details are synthetic.

Broker 1002 buys 60 blue-chip shares at 143 twice for a euro investor, entered once as a dollar amount and once as a
share count. Broker 1003 sells 396 dollars of a penny stock at 4 for a dollar investor. Broker 1001 makes two calls
with no trade on the same day, and one purchase the following January.
"""

FEEDS = {
    "raw_brokers": [
        (1001, "Ada Vell", 1001, "1970-01-31"),
        (1002, "Bo", 1001, None),
        (1003, "Cy de Orm", 1003, None),
    ],
    "raw_stocks": [
        (3001, "Alloy Works", "Blue Chip Stock"),
        (3002, "Tiny Mills", "Micro Cap Stock"),
    ],
    "raw_stock_spots": [
        (3001, "2024-01-02", "143"),
        (3002, "2024-01-02", "4"),
        (3001, "2025-01-02", "200"),
    ],
    "raw_exchange_rates": [("2024-01-02", "0.27", "1.1")],
    "raw_past_investors": [
        (2001, "Eve Roux", "eve@post.example", "France", "Euro", "33-5550001", 50_000),
        (2002, "Sam Hill", "sam@mail.example", "USA", "US Dollar", "1-5550002", 70_000),
        (2003, "Tal", "tal@Post.example", "Israel", "Shekel", "972-5550003", None),
    ],
    "raw_new_investors": [
        (10, "Noa Bar Lev", "noa@grazi.example", "Israeli", 60_000, "055-5550004")
    ],
    "raw_calls": [
        (10, "Bo", "2024-01-02", "alloy works", "8580$", 2001, 1),
        (20, "1002", "2024-01-02", "3001", "60", 2001, 1),
        (30, "Cy de Orm", "2024-01-02", "3002", "-396$", 2002, 1),
        (40, "1001", "2024-01-02", "line busy", None, 2003, 1),
        (50, "1001", "2024-01-02", "0", None, 2004, 1),
        (60, "1001", "2025-01-02", "3001", "2", 2002, 1),
    ],
}


def make_investor_request(
    request_id: int, batch_id: int, email: str = "new@post.example", phone: str = "33-1"
) -> tuple:
    """Build an insert request for a French investor, valid unless given an invalid email or phone number."""
    return (
        request_id,
        batch_id,
        "2024-02-01 10:00:00",
        "New",
        "Comer",
        email,
        "France",
        phone,
        1,
    )
