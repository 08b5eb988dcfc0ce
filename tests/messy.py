"""Small synthetic test tables with a high rate of data quality issues of every kind.

Values are sampled from short lists, so duplicate keys, adjacent dates and tied sums are far more
common than in real data. Any column but the first may be null, and any foreign key may be orphaned.
Keys are skewed: the lowest id of each table receives about a third of the references to that table.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

NAMES = [
    "Alder & Birch",
    "ALDER-BIRCH",
    "Alder & Birck",
    "Alder Birchh",
    "Adler & Birch",
    "lder & Birch",
    ' "Cedar", Ltd\\ ',
    "Cedar\nLtd",
    "Cedar\r\nLtd.",
    "Cedar\rLta",
    "Café Dunes",
    "Café Dunes",
    "\U00020000 Dunes 7",
    "\U00020001 Dunes 7",
    "ΟΔΟΣ ΕΝΑ",
    "ΟΔΟΣΕΝΑ",
    "#Elm \U0001f333",
    " ",
]
EMAILS = [
    "a@b.example",
    " A@B.example ",
    "a@b",
    "a@.b",
    "a@b.",
    "a@..b",
    "@b.c",
    "a b@c.d",
    "a@b@c.d",
    "  ",
]
STARTS = [
    "2022-01-31",
    "2023-01-01",
    "2023-07-15 09:30:00.000001",
    "2024-01-01",
    "2024-02-29",
    "2024-04-30",
    "2024-09-08 00:30:00",
    "2024-12-31",
    "2025-01-01",
    "2025-02-01",
]
TERM_DAYS = [-40, -1, 0, 0.55, 30, 181, 364, 364, 365, 365, 366, 366.75, 730, 730, 1095]
AMOUNTS = [
    "0",
    "-2.345",
    "-0.004",
    "0.005",
    "100",
    "100",
    "250.5",
    "1200",
    "1200.0101",
    "9999999.9999",
]
STATUSES = ["Active"] * 8 + ["Expired", "Expired", "Cancelled", "Suspended", "active"]
CHANGE_TIMES = [
    "2024-12-31 23:00:00",
    "2025-01-01",
    "2025-01-20 12:00:00",
    "2025-02-01",
    "2025-02-01 00:00:00.000001",
    "2025-04-01",
    "2025-04-02",
]
DELAY_SECONDS = [-1.5, 0, 86400, 86400.5, 86401]
LOOKUP = [
    "product_code,product_family,sort_order,weight,note",
    "P146,,1,0.5,first wins",
    "P146,Base,2,1,",
    'P17,"Tax, ""Plus""",-3,-1.25,"two\nlines"',
    "P18, NA ,+4,1e3,back\\slash",
    "P19,NA,2147483648,1.,",
    'P20,"",00000000000007,.5,""""',
    "P21,NA,5\n," + "9" * 400,
    "P22",
    "P23,a,1,1,b,too many",
    'P24,stray"quote,1,1,',
    'P25,"open,1,1,',
    'P26,"closed"early,1,1,',
    ",,,,",
    ",,,,,",
    'P27,Long,1,1,"' + 'long "", ' * 5000 + '"',
    "",
    None,
]


def generate_messy_tables(seed: int = 1, size: int = 400) -> dict[str, list[dict]]:
    """Generate all source tables, with about ``size`` agreements."""
    rng = random.Random(seed)

    def choice_or_null(*values: object) -> object:
        return None if rng.random() < 0.04 else rng.choice(values)

    def random_text(*values: str) -> str | None:
        return "" if rng.random() < 0.04 else choice_or_null(*values)

    def random_fk(count: int, skew: float = 0.3) -> int | None:
        return 0 if rng.random() < skew else choice_or_null(rng.randint(-1, count - 1))

    def random_term(start_col: str, end_col: str) -> dict:
        start = datetime.fromisoformat(rng.choice(STARTS))
        return {
            start_col: choice_or_null(start),
            end_col: choice_or_null(start + timedelta(rng.choice(TERM_DAYS))),
        }

    def make_line_item() -> dict:
        return {
            "product_id": random_fk(n_products),
            "extended_price": choice_or_null(None, None, *AMOUNTS),
            "quantity": choice_or_null("-1", "0", "0.33", "1", "1", "12"),
            "unit_price": choice_or_null(*AMOUNTS),
        }

    def make_agreement() -> dict:
        return {
            "account_id": random_fk(n_accounts),
            "order_id": random_fk(n_orders, skew=0.02),
            "person_id": random_fk(n_people, skew=0.02),
            "origin_quote_id": random_fk(n_quotes // 2, skew=0.02),
            "agreement_num": random_text(f"A{rng.randrange(size // 4)}"),
            "revision": choice_or_null(1, 2, 10),
            "multi_term_flag": random_text("Y", "N", "y"),
            "multi_term_end": choice_or_null(
                None, "2024-06-30", "2028-02-29 23:59:59.999999"
            ),
            **random_term("sub_start", "sub_end"),
            "term_type": random_text("Fixed", "Rolling"),
            "aar_pct": choice_or_null("0", "2.5", "-4.125"),
            "currency": random_text("GBP", "GBP", "EUR", "USD", "CHF", "gbp", "EUR "),
            "total_value": choice_or_null(*AMOUNTS),
            "trial_flag": random_text(*"NNNNNNNYn"),
            "status": random_text(*STATUSES),
        }

    def make_change(change_id: int) -> dict:
        changed_at = datetime.fromisoformat(rng.choice(CHANGE_TIMES))
        target_id = 0 if rng.random() < 0.3 else rng.randrange(size + 20)
        change_type = rng.choice(["I", "U", "U", "U", "U", "D", "D", "d", ""])
        row = rng.choice(
            [make_agreement(), rng.choice(agreements), agreements[target_id % size]]
        )
        return {
            **({} if change_type == "D" and change_id % 2 else row),
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": changed_at,
            "received_at": (
                changed_at + timedelta(seconds=rng.choice(DELAY_SECONDS))
                if rng.random() < 0.7
                else datetime.fromisoformat(rng.choice(CHANGE_TIMES))
            ),
            "agreement_id": target_id,
        }

    def with_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [{id_column: row_id, **row} for row_id, row in enumerate(rows)]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    n_accounts = size // 5
    n_people = size
    n_orders = size // 2
    n_quotes = size
    codes = [
        "P146",
        "P3",
        "p3",
        "p146",
        "P17",
        None,
        "",
        *(f"P{n}" for n in range(16, 32)),
    ]
    n_products = len(codes)
    agreements = with_duplicates([make_agreement() for _ in range(size)])
    units = [
        "United Kingdom",
        "United Kingdom",
        "UNITED KINGDOM",
        "a/b=%é*" * 99,
        "007",
        "",
        None,
    ]
    account_rows = [
        {
            "bu_id": random_fk(len(units)) if row_id else 0,
            "position_id": random_fk(12) if row_id else 0,
            "customer_code": random_text("C1", "C10", "C2", "c1", "Ｃ", "\U0001f333"),
            "customer_name": random_text(*NAMES),
            "subclass": random_text("Media", "Media", "media ", "Charity"),
            "secondary_subclass": random_text("Small", "Large"),
        }
        for row_id in range(n_accounts)
    ]
    contact_rows = [
        {
            "person_id": choice_or_null(row_id),
            "last_name": random_text("Ash", "Oak", "O'ak"),
            "first_name": random_text("Kim", "Sam"),
            "job_title": random_text("Buyer", "NA"),
            "email": random_text(*EMAILS),
            "phone": random_text("+999 1", "0099"),
        }
        for row_id in range(n_people)
    ]
    product_rows = [
        {
            "product_code": code,
            "product_name": random_text(*NAMES),
            "product_class": random_text("Tax", "Trusts"),
            "gtm_type": random_text("Direct", "Online"),
            "item_type": random_text("Content"),
            "package_level": random_text("0", "1"),
            "product_type": random_text("Add-on", "Subscription"),
        }
        for code in codes
    ]
    quote_rows = [
        {
            "origin_quote_id": choice_or_null(
                None, row_id, *[random_fk(n_quotes // 2, skew=0.02)] * 8
            ),
            **random_term("renewal_start", "renewal_end"),
            "created_at": choice_or_null("2024-07-05", "2024-07-04 23:59:59", *STARTS),
        }
        for row_id in range(n_quotes)
    ]
    order_lines = [
        {"order_id": random_fk(n_orders, skew=0.02), **make_line_item()}
        for _ in range(2 * size)
    ]
    quote_lines = [
        {"quote_id": random_fk(n_quotes, skew=0.02), **make_line_item()}
        for _ in range(4 * size)
    ]
    positions = [
        {"employee_id": random_fk(10, skew=0) if row_id else 0} for row_id in range(12)
    ]
    return {
        "agreement": with_ids("agreement_id", agreements),
        "customer_account": with_ids("account_id", account_rows),
        "business_unit": with_ids("bu_id", [{"bu_name": name} for name in units]),
        "sales_position": with_ids("position_id", positions),
        "contact": with_ids("contact_id", with_duplicates(contact_rows)),
        "product": with_ids("product_id", product_rows),
        "sales_order": [
            {"order_id": n, "order_type": random_text("New", "Renewal")}
            for n in range(n_orders - 9)
        ],
        "order_item": with_ids("order_item_id", with_duplicates(order_lines)),
        "sales_quote": with_ids("quote_id", quote_rows),
        "quote_item": with_ids("quote_item_id", with_duplicates(quote_lines)),
        "agreement_change": with_duplicates(
            [make_change(change_id) for change_id in range(size)]
        ),
        "lookup_csv": with_ids(
            "record_id", [{"csv_text": record} for record in LOOKUP]
        ),
        "price_test": [
            {"agreement_id": n, "rise_pct": choice_or_null(0, 5, 30)}
            for n in range(-5, size)
        ],
    }
