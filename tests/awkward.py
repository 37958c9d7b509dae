"""A small shop, entirely made up for the tests, in which odd values, ties and repeats are the rule.

The addresses are invented and the broken JSON is broken on purpose.
"""

import json
from decimal import Decimal
from random import Random

from tests.building import day

N_DAYS = 45
SELLERS = ["S1", "S1", "S1", "S2", "S2", "s1", " S1", "", "Ｓ", "😀", None]
CUSTOMERS = [*(f"C{number}" for number in range(12)), "C0", "C0", "C0", "c1", "", None]
PRODUCTS = ["P1", "P1", "P2", "P3", "P4", "p1", "", "é", None]
TEXTS = [
    "Plain",
    "plain",
    " Plain ",
    "",
    "unknown",
    'say "hi"\\',
    "two\r\nlines",
    "é",
    "é",
    " 😀",
    None,
]
COUNTRIES = ["FR", "FR", "fr", "", "unknown", None]
STATUSES = [
    "completed",
    "cancelled",
    " Refunded ",
    "CANCELLED",
    "cancelled\n",
    "pending",
    None,
]
AMOUNTS = [
    "100.00",
    "100.00",
    "70.00",
    "35.00",
    "0.01",
    "0.05",
    "0.00",
    "-100.00",
    "-60.00",
    "999.99",
    None,
]
METRICS = [
    "revenue_drop",
    "revenue_drop",
    "Revenue_Drop",
    "",
    "a/b=c",
    "stock_out",
    None,
]
JSON_NUMBERS = [
    1,
    2.5,
    -2.5,
    0.005,
    "12.345",
    "-0.5",
    "12,5",
    "two",
    "",
    True,
    [1],
    1e30,
    2147483648,
    None,
]
JSON_DATES = [
    "2026-02-30",
    "2026-4-1",
    "01/04/2026",
    "2026-04-01T00:00:00",
    20260401,
    None,
]
MALFORMED_BODIES = [
    "",
    "[]",
    "null",
    '"text"',
    '{"orders": [',
    "{}",
    '{"orders": null}',
    '{"orders": {}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Rows for every input table."""
    random = Random(seed)
    pick = random.choice

    def amount() -> Decimal | None:
        return (text := pick(AMOUNTS)) and Decimal(text)

    def order(on: int, complete: bool = False) -> dict:
        def some(ids: list) -> str | None:
            return pick(
                [value for value in ids if value is not None] if complete else ids
            )

        return {
            "order_id": pick(["", *(f"O{number}" for number in range(25))]),
            "seller_id": some(SELLERS),
            "customer_id": some(CUSTOMERS),
            "product_id": some(PRODUCTS),
            "seller_name": pick(TEXTS),
            "seller_country": pick(COUNTRIES),
            "product_name": pick(TEXTS),
            "product_category": pick(COUNTRIES),
            "base_price": amount(),
            "quantity": pick([1, 1, 2, 3, 0, -1, None]),
            "total_amount": amount(),
            "status": pick(STATUSES),
            "dt": day(on),
        }

    def address() -> str | None:
        return pick(
            [
                f"{pick(['a', 'A', ' a'])}{random.randrange(30)}@example.org",
                "unknown",
                None,
            ]
        )

    def json_order(on: int, dirt: float) -> object:
        fields = {
            **order(on, complete=True),
            "total_amount": pick([100, 70.0, "35.00", None]),
        }
        fields |= pick(
            [
                {},
                {"customer_email": address(), "customer_city": pick(TEXTS)},
                {"gift": {"dt": 1}},
            ]
        )
        fields |= pick(
            [
                {},
                {"seller_name": 7},
                {"status": False},
                {"Status": "loud"},
                {"tags": []},
            ]
        )
        del fields[pick(["seller_name", "product_name", "quantity", "status"])]
        if random.random() >= dirt:
            return fields
        spoilt = [
            {"quantity": pick(JSON_NUMBERS)},
            {"total_amount": pick(JSON_NUMBERS)},
            {"dt": pick(JSON_DATES)},
        ]
        spoilt += [{"order_id": pick([5, None])}, {"customer_id": None}]
        return pick(
            [*(fields | change for change in spoilt), pick([None, "later", [fields]])]
        )

    def dump(value: object) -> str:
        return json.dumps(
            value, default=str, ensure_ascii=pick([True, False]), indent=pick([None, 1])
        )

    stored = [
        order(on)
        for on in range(N_DAYS)
        if on != 20
        for _ in range(random.randrange(4, 22))
    ]
    facts = list({(row["order_id"], row["dt"]): row for row in stored}.values())

    # Arrival numbers do not rise with the batch day, one day has no batch, and three batches have null keys.
    feed = []
    numbers = iter(random.sample(range(-500, 5000), 1000))
    null_keys = {
        N_DAYS + 1: ["order_id", "dt"],
        N_DAYS + 4: ["seller_id"],
        N_DAYS + 5: ["product_id"],
    }
    for batch in [N_DAYS + offset for offset in (-2, -1, 0, 1, 2, 4, 5, 6, 7, 8)]:
        for _ in range(30):
            row = order(batch - pick([0, 0, 0, 1, 1, 2, 7, 8, 25, -1]), complete=True)
            row |= {
                key: None for key in null_keys.get(batch, []) if random.random() < 0.2
            }
            feed += [{"feed_seq": next(numbers), "batch_dt": day(batch), **row}] * pick(
                [1, 1, 1, 1, 3]
            )
    random.shuffle(feed)

    def body(batch: int) -> str:
        orders = [
            json_order(batch - pick([0, 1]), dirt=0.1)
            for _ in range(random.randrange(7))
        ]
        return dump(
            {"date": pick([day(batch), day(batch), day(0), 3]), "orders": orders}
        )

    batches = [N_DAYS + pick([-1, 0, 1]) for _ in range(60)]
    bodies = [*MALFORMED_BODIES, *map(body, batches[len(MALFORMED_BODIES) :])]
    payloads = [
        (dump(json_order(on, dirt=0.5)), day(on))
        for on in (N_DAYS - 4, N_DAYS - 1)
        for _ in range(80)
    ]
    payloads += [(text, day(N_DAYS - 4)) for text in MALFORMED_BODIES]

    def members(ids: list) -> list[str]:
        known = sorted({value for value in ids if value is not None})
        return [*random.sample(known, len(known) * 2 // 3), "unused"]

    def listing(ids: list, *attributes) -> list[tuple]:
        pulls = [day(pick([3, 15, 30, 60])) for _ in range(40)]
        entries = [
            (next(numbers), pull, pick(ids), *(value() for value in attributes))
            for pull in pulls
        ]
        return entries + entries[:5]

    measures = [0.3, 0.5, -1.0, float("nan"), float("inf"), None]
    anomaly_days = [day(N_DAYS - 1), day(N_DAYS - 2), day(3), None]
    anomalies = [
        (
            pick(SELLERS),
            pick(anomaly_days),
            pick(METRICS),
            pick(measures),
            pick(measures),
        )
        for _ in range(60)
    ]
    return {
        "fact_orders": facts,
        "order_feed": feed,
        "bronze_objects": [
            (next(numbers), day(batch), text) for batch, text in zip(batches, bodies)
        ],
        "raw_orders": payloads + payloads[:10],
        "dim_seller": [
            (key, pick(TEXTS), pick(COUNTRIES), pick([day(0), None]))
            for key in members(SELLERS)
        ],
        "dim_customer": [
            (key, address(), pick(TEXTS), None) for key in members(CUSTOMERS)
        ],
        "dim_product": [
            (key, pick(TEXTS), pick(COUNTRIES), amount()) for key in members(PRODUCTS)
        ],
        "seller_feed": listing(SELLERS, lambda: pick(TEXTS), lambda: pick(COUNTRIES)),
        "product_feed": listing(
            PRODUCTS, lambda: pick(TEXTS), lambda: pick(COUNTRIES), amount
        ),
        "anomaly_log": anomalies + anomalies[:10],
        "order_audits": [
            (number, row["order_id"], row["dt"], pick([True, False, None]))
            for number, row in enumerate(random.choices(stored, k=150))
        ],
    }
