"""Test feeds sampled from small pools of edge-case values, to cover combinations of nulls, ties and duplicates.

All names, addresses, phone numbers and malformed entries are synthetic.
"""

import random
from datetime import date, datetime, timedelta

DAYS = [
    date(2023, 12, 28) + timedelta(days)
    for days in (0, 1, 3, 4, 5, 6, 9, 10, 11, 34, 63, 64, 369, 370, 440)
]

BROKERS = [
    (1001, "Ada Vell", 1001, "1970-01-31"),
    (1002, "Bo", 1001, None),
    (1003, "Çé van Orm  ", 1002, "1960-02-29"),
    (1004, "ADA VELL ", 1003, "1999-12-31"),
    (1005, None, None, None),
    (1006, " Lead Space", 1007, None),
    (1007, "Two  Spaces", 1008, None),
    (1008, "", 1006, None),
    (1009, "Long " + "n" * 120, 1008, None),
    (1010, "1001", 9_000_000_000, None),
    (1011, "No Calls", 1010, None),
    (1012, "Idle Too", 1012, None),
    (2**62, "Far Away", 1004, None),
]
STOCKS = [
    (3001, "Alloy Works", "Blue Chip Stock"),
    (3002, "alloy works ", "Growth Stock"),
    (3003, "Émail Mills", "blue chip stock  "),
    (3004, None, None),
    (3005, "0", " Blue Chip Stock"),
    (3006, "Never Quoted" + "!" * 50, "Micro Cap Stock"),
]
QUOTED_STOCK_IDS = [3001, 3002, 3003, 3004, 3005, 9999]
DELETE_REQUESTS = [
    (1, 1001, None),
    (2, None, 1001),
    (3, 1002, 1011),
    (4, None, 1011),
    (5, 5, 5),
    (6, None, None),
]

BROKER_ENTRIES = [
    *(
        "1001",
        "1001",
        "1002",
        " 1003 ",
        "+1004",
        "001005",
        "1006",
        "1007",
        "1009",
        "-7",
        "777",
        None,
    ),
    *(
        "Ada Vell",
        "bo  ",
        "ÇÉ VAN ORM",
        " Lead Space",
        "Lead Space",
        "Two  Spaces",
        "Two Spaces",
        "Far Away",
        "  ",
    ),
    *(
        "Ada Vel",
        "Ce van Orm",
        "B",
        "nobody at all",
        "1001\t",
        "1001\n",
        "1001.0",
        "1" * 19,
        "Long " + "n" * 119,
    ),
]
STOCK_ENTRIES = [
    *(
        "3001",
        "3001",
        "3001",
        "3002",
        "3002",
        " 3003",
        "+3004",
        "3005",
        "3006",
        "9999",
        "-3001",
        None,
    ),
    *(
        "Alloy Works",
        "ALLOY WORKS  ",
        "ÉMAIL MILLS",
        " Alloy Works",
        "0",
        " -0 ",
        "000",
        "0" * 19,
        "1.5",
        "٣٠٠١",
    ),
    *(
        "no sale",
        " No Sale ",
        'said "later", twice',
        "後で 👍",
        "x" * 51,
        "y" * 50 + "  ",
        "",
        "  ",
        "back\\slash",
    ),
]
VALUES = [
    *(
        "10",
        "10",
        "-10",
        "-3",
        "7",
        "100$",
        "100$",
        "-100$",
        "100.00$",
        "0.0001",
        "0",
        "0$",
        " 2.5 ",
        " -33.3333$ ",
    ),
    *(
        None,
        None,
        None,
        "",
        " ",
        "-",
        "$",
        "--4",
        "+4",
        "4.",
        ".4",
        "1.23456",
        "1,200$",
        "4 $",
        "4\n",
        "9" * 15,
        "1e3",
    ),
]
PRICES = ["10", "10", "10", "3", "0.0007", "33.3333", "250.5", "0", "-4", None]
COUNTRIES = [
    "Israel",
    "ISRAEL ",
    "Israeli",
    "israeli ",
    "France",
    " France",
    "USA",
    "Österreich",
    "49",
    "",
    None,
]
CURRENCIES = ["Shekel", "shekel ", "Euro", "Euro", "US Dollar", None]
NAMES = [
    "Ann Lee",
    "Ann",
    "Ann de la Rue ",
    " Ann",
    "Z" * 51 + " " + "é" * 50,
    "",
    "  ",
    None,
]
EDGE_CASE_EMAILS = [
    "a.b@Post.co.example",
    "A.B @post.co.example",
    "x@y@Mail .example",
    "p@grazi.example",
    None,
]
INVALID_EMAILS = [
    "nobody",
    "no.dot@here",
    "@.example",
    "",
    "s@" + "x" * 50 + ".example",
]
PHONES = [
    "33-5550001",
    "+33-555 0001",
    "5550001",
    "055-5550002",
    "972-555550002",
    "055-5",
    "05",
    "",
    None,
]
REQUEST_COUNTRY_PHONES = [
    *(
        ("France", phone)
        for phone in (
            "33-1",
            "0033-1",
            " +33 -1",
            None,
            "331",
            "-33-1",
            "34-1",
            "3 3-1",
            "",
        )
    ),
    *(
        ("israel ", "972-5"),
        ("USA", "1-"),
        ("49", "49-1"),
        ("Österreich", "43-1"),
        ("Atlantis", None),
        (None, "1-5"),
    ),
]
HEADER = "broker,date,stock,value,iid,month"
EDGE_CASE_LINES = [
    *(
        HEADER,
        HEADER + "\r",
        HEADER.upper(),
        "",
        "\r",
        "\r\r",
        " ",
        None,
        ",,,,,",
        "1001,01/01/2024,3001,5,2001",
    ),
    *(
        '"Ada, Vell",01/01/2024,3001,5,2001,1',
        "1001,30/02/2024,3001,5,x,y",
        "1001,1/1/2024,3001,5,2001,1",
    ),
    *(
        "1001,2024-01-01,3001,5,2001,1",
        "1001,01/01/0000,3001,5,2001,1",
        "1001,29/02/2024,3001,5, 2001,1",
    ),
    *(
        "1001,,3001,5,2001,123",
        "1001,,3001,5," + "1" * 19 + ",1",
        "1001,01/01/2024,3001,5,2001,1\r\r",
    ),
]


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every feed, deterministically for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_email() -> str | None:
        return choice(
            [f"user{rng.randrange(25)}@post.example"] * 12
            + EDGE_CASE_EMAILS
            + INVALID_EMAILS
        )

    def random_phone() -> str | None:
        return choice([f"1-55500{rng.randrange(10, 50)}"] * 12 + PHONES)

    def make_call() -> tuple:
        investor_id = choice(
            [
                2001,
                2001,
                2001,
                2002,
                rng.randrange(2001, 2075),
                rng.randrange(2001, 2075),
                None,
            ]
        )
        return (
            choice(BROKER_ENTRIES),
            choice([*DAYS, None]),
            choice(STOCK_ENTRIES),
            choice(VALUES),
            investor_id,
            choice([1, None]),
        )

    def to_csv_line(fields: tuple) -> str:
        broker, day, *other_fields = fields
        values = (
            "" if field is None else str(field)
            for field in (broker, day and f"{day:%d/%m/%Y}", *other_fields)
        )
        return ",".join(values) + choice(["", "\r"])

    def make_insert_request(index: int) -> tuple:
        is_valid = rng.random() < 0.6
        email, (country, phone) = (
            (EDGE_CASE_EMAILS[0], REQUEST_COUNTRY_PHONES[0])
            if is_valid
            else (random_email(), choice(REQUEST_COUNTRY_PHONES))
        )
        email = "new@unheard.example" if index % 17 == 0 else email
        return (
            index * 3,
            index // 2,
            datetime(2024, 1, 1),
            choice(NAMES),
            choice(NAMES),
            email,
            country,
            phone,
            1,
        )

    def make_price_correction(index: int) -> tuple:
        return (
            index,
            datetime(2024, 6, choice([1, 2, 3])),
            choice([3001, 3002, 3006, 8888]),
            choice(DAYS),
            choice(PRICES),
        )

    def duplicate_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    def random_seq_nos(count: int) -> list[int]:
        """Return unique, unordered sequence numbers spanning the bigint range."""
        large_values = (3**33 // 7 * step for step in range(1, 3000))
        return [
            2**63 - 1,
            -(2**63),
            *rng.sample([*range(-500, 500), *large_values], count - 2),
        ]

    calls = duplicate_and_shuffle([make_call() for _ in range(1500)])
    lines = duplicate_and_shuffle(
        EDGE_CASE_LINES
        + [to_csv_line(choice(calls)) for _ in range(60)]
        + [to_csv_line(make_call()) for _ in range(60)]
    )
    lines.append("555,01/07/2024,3001,5$,2001,7")
    salaries = [50_000, 90_000, 0, -1, None]
    return {
        "raw_calls": [
            (seq_no, *fields)
            for seq_no, fields in zip(random_seq_nos(len(calls)), calls)
        ],
        "raw_brokers": BROKERS,
        "raw_stocks": STOCKS,
        "raw_stock_spots": duplicate_and_shuffle(
            [
                (stock_id, day, choice(PRICES))
                for stock_id in QUOTED_STOCK_IDS
                for day in rng.sample(DAYS, 13)
            ]
        ),
        "raw_exchange_rates": [
            (day, choice(["0.27", "75", None]), choice(["1.1", "100", "0", "-2"]))
            for day in DAYS[1:]
        ],
        "raw_past_investors": [
            (
                investor_id,
                choice(NAMES),
                random_email(),
                choice(COUNTRIES),
                choice(CURRENCIES),
                random_phone(),
                choice(salaries),
            )
            for investor_id in (*range(2001, 2040), 2050)
        ],
        "raw_new_investors": [
            (
                seq_no,
                choice(NAMES),
                random_email(),
                choice([*COUNTRIES, "Atlantis"]),
                choice(salaries),
                random_phone(),
            )
            for seq_no in random_seq_nos(20)
        ],
        "investor_inserts": duplicate_and_shuffle(
            [make_insert_request(index) for index in range(150)]
        ),
        "delete_requests": DELETE_REQUESTS,
        "price_corrections": duplicate_and_shuffle(
            [make_price_correction(index) for index in range(70)]
        ),
        "call_file_lines": [
            (line_id, f"desk{index % 3}.csv", index // 3 + 1, text)
            for index, (line_id, text) in enumerate(
                zip(sorted(random_seq_nos(len(lines))), lines)
            )
        ],
    }
