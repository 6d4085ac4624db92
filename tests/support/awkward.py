"""Generate a small dataset of edge cases that still satisfies the tables' few constraints.

All values are synthetic, including the deliberately malformed JSON and command output. Each table is skewed
so that one hot key holds about a third of the rows, and timestamps come from short lists so that ties are common.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.plans.profiles.feeds import ATTRIBUTES

TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "a",
    "A",
    " a ",
    "é",
    "é",
    "🌿",
    "～",
    'say "x", y',
    "a\\",
    "a\nb",
    "a\r\nb",
]

# The third timestamp falls in a DST gap in Berlin, the session time zone used by the tests.
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2024, 1, 1),
    datetime(2024, 3, 31, 2, 30),
    *(
        datetime(2024, 12, 20, 23, 59, 59, 999999) + timedelta(days=days)
        for days in range(25)
    ),
]
DELIVERIES = [date(2024, 1, 1), date(2024, 3, 31), date(2025, 1, 1)]
PRICES = [
    Decimal(text)
    for text in ("0.00", "0.01", "0.05", "10.10", "-10.10", "19.99", "95000000.00")
]
DISCOUNTS = [
    None,
    *(Decimal(text) for text in ("0.00", "0.15", "0.50", "1.25", "-999.99")),
]
QUANTITIES = [0, -2, 1, 1, 1, 3, 2**31 - 1]
CUSTOMER_IDS = [-5, 0, *range(3, 90, 3), 2**40]
PRODUCT_IDS = [-1, *range(2, 60, 2), 2**41]
ORDER_IDS = list(range(-3, 240, 3))

_BROKEN_JSON = [
    "",
    " \t",
    "not json",
    '{"business_id": "a", "na',
    '[{"business_id": "a"}]',
    "null",
    "7",
    '"text"',
]
_BROKEN_JSON += [
    '{"business_id": "a", "stray": 1} tail',
    '{"name": "a"}{"name": "b"}',
    "{'business_id': 'a'}",
]
_BUSINESS_IDS = [
    None,
    "",
    "a",
    "A",
    " a",
    "é",
    "🌿",
    "～",
    "7",
    "007",
    "100007",
    7,
    "2147483647",
    "2147483648",
    "-7",
]

_COMMAND_OUTPUTS = {
    "top": [
        "top - up\n%Cpu(s): 1.0 us,  0.0 ni,100.0 id,  0.0 wa\n",
        "Cpu(s): 2.5% us, 87.5% id\nCpu(s): 1.0 id\n",
        "Cpu(s): cut off\nCpu(s): 1.0 id\n",
        "cpu(s): 5.0 id\n",
        "%Cpu(s): 100.25 id\n",
        "%Cpu(s): 99.99999 id\n",
        *(
            f"%Cpu(s): 90 us, {idle} id\n"
            for idle in ("10.0", "10", "0.0", "3.3", "9.9") * 6
        ),
    ],
    "free": [
        "  total used\nMem:\t8000  2000 1\n",
        "Mem: 0 0\n",
        "Mem: 7953 3000\n",
        "Mem: 8G 2\n",
        "Mem: 10\n",
        "Mem",
    ],
    "df": [
        "Filesystem Size\n /dev/a\t1.8T 1G 1G 45% /\n",
        "/dev/a 246G 1G 1G 007% /\n/dev/b 1G 1G 1G 99% /b\n",
        "Filesystem\n/dev/a 9G 1G 1G 100%",
        "Filesystem\n\n/dev/a 1G 1G 1G 5% /\n",
        "Filesystem\n/dev/a 1G 1G 1G - /\n",
        "Filesystem\n",
    ],
}
_LOG_FRAGMENTS = [
    "======== Sun Mar 30 02:30:00 UTC 2025 ========",
    "======== Xyz Mar 30 00:00:00 UTC 2025 ========",
    "======== Thu Apr  3 10:00:01 UTC 2025 ========",
    "======== Sun Feb 30 10:00:01 UTC 2025 ========",
    "======== Thu Apr  3 10:00:01 CET 2025 ========",
    "========  ========",
    "CPU Usage:\n18.4%",
    "CPU Usage:\n7%",
    "CPU Usage:",
    "Memory Usage:\n3000/7953 MB (37.7216%)",
    "Memory Usage:\n0/0 MB (-nan%)",
    "Memory Usage:\n1/9 MB (1e-05%)",
    "Disk Usage:\n52% of 246G",
    "Disk Usage:\n52% of",
    " Disk Usage:\n1% of 1G",
    "",
    "stray line",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def hot(self, values: list):
        """Sample with skew: return the last value a third of the time, otherwise choose uniformly."""
        return values[-1] if self.random.random() < 1 / 3 else self.pick(values)

    def some_id(self, ids: list[int]) -> int | None:
        return self.hot([None, 999_999, *ids])

    def limited(self, max_length: int) -> str | None:
        return self.pick([*TEXTS, *TEXTS, "🌿" * max_length, "x" * (max_length + 1)])

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        self.random.shuffle(rows)
        return rows

    def feed(self, name: str) -> list[dict]:
        values = [*TEXTS, *["Yes"] * 8, "0-4999", "50001+"]
        customer_ids = [
            *[None] * 3,
            *[7] * 8,
            *self.random.choices(range(-5, 20), k=40),
        ]
        return [
            {
                "customer_id": customer_id,
                **{column: self.pick(values) for column in ATTRIBUTES[name]},
            }
            for customer_id in customer_ids
        ]

    def flat_orders(self) -> list[dict]:
        amounts = [
            None,
            float("nan"),
            float("inf"),
            -1e15,
            0.125,
            -2.665,
            0.1 + 0.2,
            1e-7,
            50.0,
            123456789012.5,
        ]
        order_dates = [
            None,
            "",
            "2024-02-30",
            "2024-2-3",
            " 2024-02-03",
            "2024-02-03\n",
            "2024-02-29",
            "2025-01-31",
        ]
        rows = [
            {
                "order_id": self.hot(ORDER_IDS),
                "customer_name": self.hot(TEXTS),
                "product": self.pick([*TEXTS, "p" * 40_000]),
                "amount": self.pick(amounts),
                "order_date": self.hot(order_dates),
                "loaded_on": self.pick(DELIVERIES),
            }
            for _ in range(250)
        ]
        return self.with_copies(rows)

    def customer(self) -> dict:
        user_number = self.random.randrange(25)
        emails = [
            None,
            " ",
            "É@x",
            "é@x",
            f"{user_number}",
            f"u{user_number}@example.com",
            f" U{user_number}@EXAMPLE.com",
        ]
        return {
            "customer_name": self.limited(100),
            "email": self.pick(emails),
            "phone": self.pick(
                [
                    None,
                    "000-0",
                    "n/a",
                    "9" * 21,
                    *(f"({self.random.randrange(15)})" for _ in range(8)),
                ]
            ),
            "address": self.limited(500),
            "city": self.limited(50),
            "state": self.limited(50),
            "country": self.pick([None, "x"]),
            "postal_code": self.pick(["00501", None]),
        }

    def product(self, prices: list) -> dict:
        return {
            "product_name": self.limited(100),
            "category": self.pick([None, "", "a", "A"]),
            "subcategory": self.limited(50),
            "price": self.pick(prices),
            "cost": self.pick([None, *prices]),
            "supplier_id": self.pick([None, 1]),
        }

    def order(self, prices: list) -> dict:
        return {
            "order_date": self.pick([None, *TIMES[1:]]),
            "status": self.limited(20),
            "shipping_method": self.limited(50),
            "shipping_cost": self.pick([None, *prices]),
        }

    def stored(self, row: dict, name: str, **primary_key: int) -> dict:
        return {
            **row,
            **primary_key,
            name: row[name] or "",
            "created_at": self.pick([None, *TIMES[:6]]),
        }

    def order_items(self) -> list[dict]:
        return [
            {
                "order_item_id": 7 * index - 20,
                "order_id": self.some_id(ORDER_IDS[10:]),
                "product_id": self.some_id(PRODUCT_IDS[3:]),
                "quantity": self.pick(QUANTITIES),
                "unit_price": self.pick(PRICES),
                "discount": self.pick(DISCOUNTS),
            }
            for index in range(500)
        ]

    def requests(self) -> list[dict]:
        """Generate requests that also populate the columns of other request kinds, which jobs must ignore."""
        prices = [*PRICES, None, Decimal("100000000.00")]
        factors = [
            None,
            *(
                Decimal(text)
                for text in ("0.8999", "0.9", "0.95", "1", "1.05", "1.2", "1.2001")
            ),
        ]
        kinds = [
            "customer",
            "product",
            "order",
            "other",
            *["line", "patch", "reprice"] * 3,
        ]
        kind_by_request_id = {2 * index - 9: self.pick(kinds) for index in range(650)}
        order_request_ids = [
            request_id
            for request_id, kind in kind_by_request_id.items()
            if kind == "order"
        ]
        rows = [
            {
                "request_id": request_id,
                "kind": kind,
                "requested_at": self.pick(TIMES),
                "customer_id": self.some_id(CUSTOMER_IDS),
                "product_id": self.some_id(PRODUCT_IDS),
                "order_request_id": self.some_id([request_id, *order_request_ids]),
                "new_customer": self.pick([None, *[self.customer()] * 9]),
                "new_product": self.pick([None, *[self.product(prices)] * 9]),
                "new_order": self.pick([None, *[self.order(prices)] * 9]),
                "quantity": self.pick([None, *QUANTITIES]),
                "discount": self.pick(DISCOUNTS),
                "omitted": self.pick(
                    [
                        None,
                        [],
                        [None],
                        ["discount", None],
                        ["status"],
                        ["order_date", "Status"],
                    ]
                ),
                "field_name": self.pick(
                    [
                        None,
                        "Email",
                        "country",
                        "phone",
                        "address",
                        *["email", "city"] * 3,
                    ]
                ),
                "new_value": self.limited(self.pick([20, 50, 100])),
                "factor": self.pick(factors),
            }
            for request_id, kind in kind_by_request_id.items()
        ]
        return self.with_copies(rows)

    def json_lines(
        self, field_options: dict[str, list], only_broken_on: date
    ) -> list[dict]:
        def generate_line() -> str:
            if self.random.random() < 0.1:
                return self.pick(_BROKEN_JSON)
            fields = [
                (name, self.hot(options))
                for name, options in field_options.items()
                if self.random.random() < 0.93
            ]
            self.random.shuffle(fields)
            return self.pick(["", " "]) + json.dumps(
                dict(fields), ensure_ascii=self.pick([True, False])
            )

        dated_lines = [(self.pick(DELIVERIES), generate_line()) for _ in range(300)] + [
            (DELIVERIES[0], "{}"),
            (only_broken_on, "?"),
        ]
        return [
            {"line_id": 3 * n, "delivered_on": day, "json_text": text}
            for n, (day, text) in enumerate(dated_lines)
        ]

    def host_texts(self) -> list[dict]:
        hosts = ["", "007", "7", "Web/1=é %", "h" * 300, "busy"]
        rows = []
        for text_id in range(900):
            origin = self.pick(["top", "top", "top", "free", "df", "df", "log", "ps"])
            if origin == "log":
                body = "".join(
                    f"{self.pick(_LOG_FRAGMENTS)}\n"
                    for _ in range(self.random.randrange(20))
                )
            else:
                body = self.pick(_COMMAND_OUTPUTS.get(origin, _COMMAND_OUTPUTS["top"]))
            time_offset = timedelta(
                minutes=10 * self.random.randrange(45),
                microseconds=self.pick([0, 0, 0, 1]),
            )
            captured_at = datetime(2025, 3, 29, 22) + time_offset
            rows.append(
                {
                    "text_id": text_id,
                    "host": self.hot(hosts),
                    "origin": origin,
                    "captured_at": captured_at,
                    "received_at": captured_at,
                    "body": self.pick([None, "", *[body] * 20]),
                }
            )
        return self.with_copies(rows)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    stars = [None, "4", True, [4], -1, 0.5, 7.25, 1, 2.5, 4.0, 5]
    business_fields = {
        "business_id": _BUSINESS_IDS,
        "name": [None, "", "x", True, "y"],
        "city": [None, "", "Ash", "ash", "Elm", "Oak"],
        "state": [None, "QA", "QB"],
        "stars": stars,
        "review_count": [None, "3", 3.0, 2**31, -(2**31), 3],
        "Name": ["a field that differs only in case"],
        "attributes": [
            None,
            {},
            {"parking": {"yard": True}, "level": 1},
            {"parking": {"street": None}, "level": 1.0},
        ],
        "mixed": [{"hidden": 1}, ""],
        "always empty": [{}],
        "dotted.name": [[], [{"inside": 1}]],
    }
    timestamps = [
        None,
        "",
        "2024-02-30 00:00:00",
        "2024-03-31T00:00:00",
        "2024-03-31 00:00:00.5",
        "2024-03-31",
        1711843200,
    ]
    timestamps += [
        "2023-12-31 23:59:59",
        "2024-03-30 23:59:59",
        "2024-03-31 00:00:00",
        "2024-03-31 02:30:00",
    ]
    review_fields = {
        "review_id": [None, "", 5, "5", *(f"r{index}" for index in range(60))],
        "business_id": ["never listed", *_BUSINESS_IDS[:-2]],
        "user_id": [None, *"uvwxyz"],
        "stars": stars,
        "date": [*timestamps, "2024-04-30 23:30:00", "2025-02-01 12:00:00"],
        "text": [None, "", 5, 'a "quoted": \\ text', "Good", "bad"],
    }
    return {
        **{f"subscriber_{feed}": generator.feed(feed) for feed in ATTRIBUTES},
        "flat_orders": generator.flat_orders(),
        "shop_customers": [
            generator.stored(
                generator.customer(), "customer_name", customer_id=customer_id
            )
            for customer_id in CUSTOMER_IDS
        ],
        "shop_products": [
            generator.stored(
                generator.product(PRICES), "product_name", product_id=product_id
            )
            for product_id in PRODUCT_IDS
        ],
        "shop_orders": [
            {
                "order_id": order_id,
                "customer_id": generator.some_id(CUSTOMER_IDS[4:]),
                "total_amount": generator.pick([None, *PRICES]),
                **generator.order(PRICES),
            }
            for order_id in ORDER_IDS
        ],
        "shop_order_items": generator.order_items(),
        "shop_requests": generator.requests(),
        "business_json": generator.json_lines(
            business_fields, only_broken_on=date(2024, 6, 1)
        ),
        "review_json": generator.json_lines(
            review_fields, only_broken_on=date(2023, 12, 1)
        ),
        "host_texts": generator.host_texts(),
    }


def write_dataset(
    tables: dict[str, list[dict]],
    output_dir: Path,
    schema_source_dir: str,
    num_files: int = 2,
) -> str:
    """Write each table as a directory of Parquet files, using its schema from the dataset in `schema_source_dir`."""
    for name, rows in tables.items():
        schema = pq.ParquetDataset(f"{schema_source_dir}/{name}.parquet").schema
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(num_files):
            table = pa.Table.from_pylist(rows[part::num_files], schema)
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)
