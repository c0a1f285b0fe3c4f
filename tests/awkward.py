"""Synthetic shop data for tests, deliberately corrupted in every way the export schemas allow.

Values are sampled from short lists so that ties, boundary values and conflicting duplicates are common. The data is
skewed: one product, one customer and one sale id each account for a large share of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.support import write_exports

NAN = float("nan")
PRODUCT_IDS = [f"p{i}" for i in range(40)] + ["", "pé", "p😀"]
CUSTOMER_IDS = [f"c{i}" for i in range(50)] + [""]
LIST_PRICES = [5.15, 100.0, 100.0, 110.0, 500.0, 500.005, 1000.0, 1000.01]
PAID_PRICES = [
    1.005,
    20.0,
    50.0,
    100.0,
    100.0,
    100.0,
    200.0,
    500.0,
    500.0,
    1000.0,
    1000.0,
    2000.0,
]
QUOTED_PRICES = [3.09, 59.99, 60.0, 90.0, 100.0, 100.004, 110.0, 450.0, 900.0]
BAD_PRICES = [
    None,
    NAN,
    float("inf"),
    0.0,
    -0.0,
    0.004,
    -5.0,
    99999999.995,
    7891234567890.0,
]
NAMES = [
    "Sr. fulano DE tal",
    "Dra.\t beltrana d'Algo-nenhum",
    "sr. zé",
    "Sr. Dr. zé",
    "Dr.zé",
    " élia  só ",
    "Sra. ",
]
TIME_FORMATS = ["%Y-%m-%d %H:%M:%S"] * 4 + [
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%dT%H:%M:%S-03:00",
    " %Y-%m-%d\t",
]
TIME_FORMATS += ["%Y-%m-%d %H:%M:%S.250", "%Y-%m-%dT%H:%M+05:30"]


class _ShopDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, common_values, edge_cases=(None,), edge_case_rate=0.04):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else common_values
        )

    def moment(self, lookback_days):
        return datetime(2026, 1, 12) - timedelta(
            hours=12 * self.random.randrange(2 * lookback_days)
        )

    def product_id(self):
        return self.pick(
            ["p1"] * 20 + PRODUCT_IDS[:36],
            [None, "P2", " p3 ", "late1", "late2", ""],
            0.1,
        )

    def product(self, ids):
        return {
            "product_id": self.pick(ids),
            "product_name": self.pick(
                [" Caneca Azul ", "Fone Mini", "Mouse\t", " Panela"],
                [None, "", "  "],
                0.1,
            ),
            "category": self.pick(
                ["Cozinha", "Informática", "Telefonia"],
                [None, "", "cozinha ", "all"],
                0.2,
            ),
            "brand": self.pick(["Alfa", "Beta", "BETA"], [None, ""], 0.1),
            "current_price": self.pick(LIST_PRICES, BAD_PRICES, 0.1),
            "created_at": self.pick(
                [datetime(2024, 1, 1)], [None, self.moment(20), self.moment(20)], 0.3
            ),
        }

    def customer(self, ids):
        return {
            "customer_id": self.pick(ids),
            "customer_name": self.pick(NAMES, [None, ""], 0.1),
            "state": self.pick(
                ["SP", "sp", "RS", "BA", "am", "DF"], [None, "XX", " SP", ""], 0.1
            ),
            "country": self.pick(["Brasil"], [None, "BR"], 0.1),
            "registered_at": self.pick([datetime(2023, 5, 5)]),
        }

    def sale(self, ids, sold_at):
        return {
            "sale_id": self.pick(
                [f"s{self.random.randrange(*ids)}"],
                [None, "hot", "hot", "hot", ""],
                0.25,
            ),
            "sold_at": self.pick(
                [sold_at],
                [
                    None,
                    datetime(1970, 1, 1),
                    datetime(2018, 11, 4),
                    datetime(2062, 1, 5),
                ],
            ),
            "customer_id": self.pick(
                ["c1"] * 10 + CUSTOMER_IDS[:25],
                [None, "C2", "stranger", *CUSTOMER_IDS],
                0.1,
            ),
            "product_id": self.product_id(),
            "channel": self.pick(
                ["ecommerce", "loja_fisica"], [None, "app", "Ecommerce"]
            ),
            "quantity": self.pick([1, 1, 2, 3], [None, 0, -1]),
            "unit_price": self.pick(
                PAID_PRICES, [*BAD_PRICES, 5000.0, 9000.0, 22000.0], 0.06
            ),
        }

    def quote(self):
        collected_at = self.moment(25).strftime(self.random.choice(TIME_FORMATS))
        return {
            "product_id": self.product_id(),
            "competitor": self.pick(
                ["Norte", "Leste", "Oeste"], [None, "NORTE", ""], 0.1
            ),
            "competitor_price": self.pick(QUOTED_PRICES, BAD_PRICES, 0.1),
            "collected_at": self.pick(
                [collected_at],
                [None, "", "2025", "ontem", "2025-11-31", "18/12/2025"],
                0.1,
            ),
        }

    def with_repeats(self, rows):
        rows += self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def feed(self, count, row_factory):
        record_ids = self.random.sample(range(1000, 9000), count)
        arrival_times = [
            datetime(2026, 1, 12) + timedelta(hours=12 * self.random.randrange(10))
            for _ in record_ids
        ]
        return [
            {"record_id": record_id, "received_at": ts, **row_factory(ts)}
            for record_id, ts in zip(record_ids, arrival_times, strict=True)
        ]


def write_edge_case_exports(output_dir, seed=7):
    generator = _ShopDataGenerator(seed)
    sales = generator.with_repeats(
        [
            generator.sale(
                (0, 1500), generator.moment(generator.pick([20], [150], 0.4))
            )
            for _ in range(1000)
        ]
    )
    products = generator.with_repeats(
        [generator.product(PRODUCT_IDS) for _ in range(110)]
    )
    customers = generator.with_repeats(
        [generator.customer(CUSTOMER_IDS) for _ in range(130)]
    )

    def make_feed_sale(received_at):
        delay = timedelta(
            seconds=generator.pick([0, 600, 3600, 86400], [-1, 86401, 900000], 0.2)
        )
        return generator.pick(
            [generator.sale((1350, 1700), received_at - delay)], sales, 0.15
        )

    def make_next_snapshot(rows, row_factory):
        return [row for row in rows if generator.random.random() < 0.8] + [
            row_factory() for _ in range(len(rows) // 5)
        ]

    quotes = generator.with_repeats([generator.quote() for _ in range(260)])
    return write_exports(
        output_dir,
        raw_sales=sales,
        raw_products=products,
        raw_customers=customers,
        raw_competitor_prices=quotes,
        sales_feed=generator.feed(400, make_feed_sale),
        product_feed=generator.feed(
            90,
            lambda _: generator.pick(
                [generator.product([*PRODUCT_IDS[:12], "late1"])], products, 0.2
            ),
        ),
        customer_feed=generator.feed(
            50,
            lambda _: generator.pick(
                [generator.customer(["c1", "c2", "stranger"])], customers, 0.5
            ),
        ),
        later_sales=make_next_snapshot(
            sales, lambda: generator.sale((1200, 1800), generator.moment(20))
        ),
        later_products=make_next_snapshot(
            products, lambda: generator.product([*PRODUCT_IDS, "late2"])
        ),
        later_customers=make_next_snapshot(
            customers, lambda: generator.customer([*CUSTOMER_IDS, "stranger"])
        ),
        later_competitor_prices=make_next_snapshot(quotes, generator.quote),
    )
