"""Generate a small synthetic warehouse in which nearly every row is an edge case.

Values are drawn from short lists of edge cases so that ties, overlaps, nulls and duplicates occur together.
All names, addresses and corrupted records are synthetic test data.
"""

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from typing import Any

from starwright import schemas
from tests.support.tables import Row

_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2014-12-31 2015-01-01 2015-01-31 2015-02-01 2015-02-28 2016-02-29 2016-06-02 2016-06-30 2016-07-01 "
        "2016-07-28 2016-12-31 2017-01-01 2018-02-28 2018-03-01 2018-07-01 2018-07-14 2018-07-15 2018-07-30 "
        "2018-12-31 2019-01-01"
    ).split()
]
_LOAD_DATES = [
    date(2018, 7, 15),
    date(2018, 7, 16),
    date(2018, 7, 29),
    date(2018, 8, 12),
]
_BAD_DATE_IDS = [
    None,
    0,
    -20160101,
    20150229,
    20161301,
    20160100,
    20160431,
    9990101,
    100000101,
    2**31 - 1,
]
_EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0, 1e300]
_AMOUNTS = [
    0.0,
    1.005,
    -1.005,
    59.99,
    59.99000168,
    0.125,
    99999999.994,
    99999999.995,
    9999999999.995,
    *_EDGE_CASE_DOUBLES,
]
_RATIOS = [0.0, 0.05, 0.15, 0.00125, -0.33335, 99.99994, 99.99995, *_EDGE_CASE_DOUBLES]
_SEGMENTS = ["Consumer", "Consumer", "Consumer", "Corporate", "consumer ", None]
_CITIES = ["Élm", "élm", " Élm", "Oak  Hill", "oak hill", "Ash", "", " ", None]
_STATUSES = [
    "COMPLETE",
    "COMPLETE",
    "SUSPECTED_FRAUD",
    "SUSPECTED_FRAUD",
    "suspected_fraud",
    "é" * 50,
    "é" * 51,
    None,
]

_HEADERS = [
    b"Order Item Id,Order Date (DateOrders),Customer Id,Product Card Id,Sales,Market,Customer Segment",
    b' MARKET ,"Sales",order item id,Sales,Product Image,"Ext/\rra \xc9",Order Date (DateOrders),Customer Id',
    b"Market",
    b"Order Id,Never Used",
]
_FIELDS = [
    *[b"1", b"2", b"3", b"1/31/2018 9:05", b"12/1/2016 23:59", b"19.99"] * 4,
    *(b"", b"NA", b"N/A", b"null", b"None", b'""', b'"NA"', b" NA"),
    *(
        b"-7",
        b"007",
        b"1.0",
        b"1.5",
        b"1e3",
        b"$19.99",
        b" 4",
        b"99999999999999999999",
        b"-0.0",
    ),
    *(
        b"#x",
        b"\\",
        b"\xa0",
        b"a\x85b",
        b"2/30/2018 9:05",
        b"1/1/2018 24:00",
        b"2018-01-31",
        b"Bogot\xe1",
    ),
    *(
        b'"a,b"',
        b'"say ""hi"""',
        b'"x\ny"',
        b'"x\r\ny"',
        b'"\\"',
        b'"12"',
        b'""""',
        b" ",
    ),
]
_BADLY_QUOTED = [b'"open', b'in"side', b'"closed"early', b"bare\nbreak", b' "padded"']


class _Generator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.places = [self.place() for _ in range(40)]
        self.shipments = [self.shipment() for _ in range(16)]

    def pick(self, *options: Any) -> Any:
        return self.random.choice(options)

    def mostly(self, default: Any, *alternatives: Any) -> Any:
        return default if self.random.random() < 0.85 else self.pick(*alternatives)

    def key(self, max_key: int) -> int | None:
        return self.mostly(self.random.randint(-1, max_key), None, 1, 1)

    def with_copies(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        return self.random.sample(rows, len(rows))

    def place(self) -> Row:
        return {
            "order_city": self.pick(*_CITIES),
            "order_state": self.mostly("West", "East", None),
            "order_country": self.mostly("Norland", "Élm", None),
            "order_region": self.mostly("North", "South", None),
            "market": self.pick("Coast", "Coast", "Coast", "coast", "Hills", None),
            "latitude": self.pick(0.0, -0.0, 0.0, 1.5, math.nan, None),
            "longitude": self.mostly(2.5, 2.5000001, math.inf, None),
        }

    def shipment(self) -> Row:
        return {
            "shipping_mode": self.pick("Regular", "Regular", "Swift", "swift ", None),
            "delivery_status": self.pick("Arrived late", None),
            "days_for_shipment_scheduled": self.pick(0, 1, 2, -1, 2**40, None),
            "days_for_shipping_real": self.pick(0, 1, 3, 3, None),
        }

    def line(self, order_item_id: int) -> Row:
        ordered_at = datetime.combine(
            self.pick(*_DAYS), self.pick(time(0), time(2, 30), time(23, 59))
        )
        shipping_delay = timedelta(hours=self.pick(-30, 0, 1, 24, 72, 24 * 2000))
        amount_columns = (
            name
            for name, dtype in schemas.NUMBER_TARGETS.items()
            if dtype.endswith(",2)")
        )
        return {
            **{
                name: self.mostly(self.pick(*_AMOUNTS[:6]), *_AMOUNTS)
                for name in amount_columns
            },
            **self.pick(*self.places),
            **self.pick(*self.shipments),
            "order_item_id": order_item_id,
            "order_id": self.key(80),
            "order_date_dateorders": self.mostly(ordered_at, ordered_at, None),
            "shipping_date_dateorders": self.mostly(ordered_at + shipping_delay, None),
            "customer_id": self.key(24),
            "customer_fname": self.mostly("Ada", "😀" * 194, "😀" * 195, None),
            "customer_lname": self.mostly("Birch", "", None),
            "customer_email": self.mostly(
                self.pick(None, " "),
                f"{self.pick('É', ' é')}{self.key(30)}@mail.invalid",
            ),
            "customer_street": self.mostly(
                self.pick(None, ""), f"{self.random.randint(1, 30)} Elm Row"
            ),
            "customer_segment": self.pick(*_SEGMENTS),
            "customer_city": self.mostly("Élm", "x" * 101, None),
            "customer_state": self.mostly("West", None),
            "customer_country": self.mostly("Norland", "  "),
            "customer_zipcode": self.mostly(
                725.0, 725.5, 12345678901.0, *_EDGE_CASE_DOUBLES[:5]
            ),
            "product_card_id": self.key(14),
            "product_name": self.mostly("Lamp", "two\nlines", None),
            "category_name": self.pick("Lights", "Lights", "Tools", None),
            "department_name": self.mostly("Home", "Garden", None),
            "product_price": self.mostly(
                self.pick(59.99, 59.99, 59.99000168, 1.005), *_AMOUNTS
            ),
            "order_item_discount_rate": self.mostly(0.05, *_RATIOS),
            "order_item_profit_ratio": self.pick(*_RATIOS),
            "late_delivery_risk": self.mostly(self.pick(0, 1), 2, -1, 2**31, None),
            "order_item_quantity": self.mostly(
                self.pick(1, 2), -1, 2**31 - 1, 2**31, -(2**63), None
            ),
            "order_status": self.pick(*_STATUSES),
            "type": self.pick("DEBIT", "WALLET", None),
        }

    def validity(self) -> Row:
        end_date = self.pick(*_DAYS) - timedelta(self.pick(0, 1))
        return {
            "effective_from": self.pick(*_DAYS, *_DAYS[:4]),
            "effective_to": self.pick(
                None, None, None, end_date, end_date, end_date, date.max
            ),
            "is_current": self.pick(True, False),
        }

    def customer(self, customer_sk: int) -> Row:
        return {
            "customer_sk": customer_sk,
            "customer_id": self.pick(*range(-1, 20), 1, 1, 1, 30),
            "customer_name": self.pick("Ada Birch", "Ada Birch", "Ada Oak", None),
            "segment": self.pick(*_SEGMENTS),
            "city": self.mostly("Élm", None),
            "state": self.mostly("West", None),
            "country": self.mostly("Norland", None),
            "zipcode": self.mostly("725", "", None),
            **self.validity(),
        }

    def product(self, product_sk: int) -> Row:
        return {
            "product_sk": product_sk,
            "product_id": self.pick(*range(-1, 12), 1, 1, 20),
            "product_name": self.mostly("Lamp", "lamp", None),
            "category_name": self.pick("Lights", "Lights", "Tools", None),
            "department_name": self.mostly("Home", "Garden", None),
            "product_price": self.pick(
                Decimal("59.99"), Decimal("59.99"), Decimal("1.01"), None
            ),
            **self.validity(),
        }

    def fact(self) -> Row:
        amounts = [
            None,
            *map(Decimal, ("0", "0.01", "0.02", "1.01", "-1.01", "59.99", "99999.99")),
        ]
        ratios = [
            None,
            *map(
                Decimal, ("0", "0.05", "0.0501", "0.15", "0.1505", "-0.0005", "99.9999")
            ),
        ]
        values_by_type = {
            "decimal(10,2)": amounts,
            "decimal(12,2)": amounts,
            "decimal(6,4)": ratios,
        }
        return {
            **{
                name: self.pick(*values_by_type[dtype])
                for name, dtype in schemas.FACT_ORDERS.items()
                if dtype in values_by_type
            },
            "order_item_id": self.random.randint(250, 550),
            "order_id": self.key(60),
            "customer_sk": self.key(75),
            "product_sk": self.key(50),
            "date_id": self.mostly(
                int(f"{self.pick(*_DAYS):%Y%m%d}"), *_BAD_DATE_IDS, 99991231
            ),
            "geography_id": self.key(42),
            "shipping_id": self.key(17),
            "quantity": self.mostly(self.pick(1, 2), -3, 2**31 - 1, None),
            "late_delivery_risk": self.mostly(self.pick(0, 1), 2, -1, None),
            "order_status": self.pick(*_STATUSES),
            "payment_type": self.pick("DEBIT", "😀", "～", None),
        }

    def record(self, record_id: int) -> Row:
        file_id = self.pick(0, 0, 0, 0, 4, 4, 1, 1, 2, 99)
        num_columns = _HEADERS[file_id % len(_HEADERS)].count(b",") + 1
        fields = self.random.choices(
            _FIELDS, k=self.mostly(num_columns, 0, 2, num_columns + 1)
        )
        if file_id == 0:
            valid_fields = [
                b"%d" % (1000 + record_id),
                self.pick(b"1/31/2018 9:05", b"12/31/2014 0:00"),
                b"1",
                b"2",
            ]
            fields[:4] = [self.mostly(value, b"", b"NA") for value in valid_fields]
        if self.random.random() < 0.05:
            fields.insert(self.random.randint(0, 2), self.pick(*_BADLY_QUOTED))
        return {"record_id": record_id, "file_id": file_id, "record": b",".join(fields)}

    def rename(self, rename_id: int) -> Row:
        names = [*_CITIES, "Coast", "Hills", "Fir", "Yew", "Box"]
        return {
            "rename_id": rename_id,
            "field_name": self.pick(
                "order_city", "order_city", "order_city", "market", "latitude", None
            ),
            "old_name": self.pick(*names),
            "new_name": self.pick(*names),
            "issued_on": self.pick(*_LOAD_DATES),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every table. Repeated order line ids are exact duplicates, and dimension keys are unique."""
    generator = _Generator(seed)
    updates = [
        {**generator.line(order_item_id), "load_date": load_date}
        for load_date in _LOAD_DATES[:-1]
        for order_item_id in generator.random.sample(range(200, 330), 70)
    ]
    order_lines = [generator.line(order_item_id) for order_item_id in range(280)]
    redelivered = [
        {**row, "load_date": _LOAD_DATES[-1]}
        for row in order_lines[:10] + updates[-15:]
    ]
    return {
        "stg_orders": generator.with_copies(order_lines),
        "stg_order_updates": generator.with_copies(updates + redelivered),
        "dim_customer": [generator.customer(key) for key in range(-1, 70)],
        "dim_product": [generator.product(key) for key in range(-1, 45)],
        "dim_geography": [
            {"geography_id": key, **generator.pick(*generator.places)}
            for key in range(40)
        ],
        "dim_shipping": [
            {"shipping_id": key, **generator.pick(*generator.shipments)}
            for key in range(16)
        ],
        "fact_orders": generator.with_copies([generator.fact() for _ in range(400)]),
        "geography_renames": [generator.rename(key) for key in range(40)],
        "extract_files": [
            {
                "file_id": key,
                "file_name": f"orders_{key}.csv",
                "header": _HEADERS[key % len(_HEADERS)],
            }
            for key in range(5)
        ],
        "extract_records": [generator.record(key) for key in range(400)],
        "rejected_lines": generator.with_copies(
            [
                {
                    **generator.line(order_item_id),
                    "load_date": load_date,
                    "reason": generator.pick("customer not found", None),
                }
                for load_date in _LOAD_DATES[:2]
                for order_item_id in generator.random.sample(range(520, 640), 80)
            ]
        ),
    }
