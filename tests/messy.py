"""Generate a small warehouse of dirty data: nulls, ties, name collisions, orphaned rows, duplicates and hot keys.

All names, addresses and malformed feed lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tests.tables import make_date_rows, day, day_key

DAYS = range(-75, 215)
CUSTOMER_KEYS = [*range(1, 120, 2), 2**40]
PRODUCT_KEYS = [*range(3, 90, 3), 2**41]
STORE_KEYS = [1, 2, 5, 8, 9, 2**35]
PROMO_KEYS = list(range(1, 40, 2))

NAMES = ["Ann", "ann", "Ann ", "Zoë", "Zoë", "Ωμέγα", "😀", "￠", "", None]
SEGMENTS = ["Consumer", "SMB", "Enterprise", "smb", "", None]
CATEGORIES = ["Garden", "garden", "Garden ", "Toys", None]
PRODUCT_NAMES = [
    "Spade",
    " Spade",
    "spade",
    "Mower",
    "Mower\n",
    "Sprinkler",
    "100% _wool_",
    "",
    None,
]
PRICES = ["0", "0.05", "10", "19.99", "25", "50", "100", "-1"]
DISCOUNTS = ["0", "0", "0.15", "0.5", "1", "1.5", "-0.1", None]
BAD_FIELDS = [
    "",
    " ",
    "-",
    "1,50",
    "$5",
    "1e3",
    "٣",
    "1.",
    ".5",
    "1.234",
    "+1",
    "7\n",
    "\t7",
    "1 2",
    "9" * 19,
    "1000",
]


def generate_messy_tables(seed: int, num_sales: int = 2500) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(keys: list, *extra_keys):
        return keys[0] if rng.random() < 1 / 3 else choice([*keys, *extra_keys])

    def random_date():
        return choice([None, *map(day, rng.sample(DAYS, 12))])

    def random_fact_keys() -> dict:
        return {
            "date_key": choice([0, 7, *map(day_key, rng.sample(sales_days, 30))]),
            "store_key": skewed_choice(STORE_KEYS[:-2] + STORE_KEYS[-1:], -1),
        }

    def random_customer() -> dict:
        email = f"u{rng.randrange(30)}é@gmail.com.example"
        return {
            "customer_id": choice(
                [None, "", *(f"C{rng.randrange(60)}" for _ in range(10))]
            ),
            "first_name": choice(NAMES),
            "last_name": choice(NAMES),
            "email": choice(
                [
                    email,
                    email.upper(),
                    f" {email} ",
                    f"{email}@x",
                    "gmailxcom",
                    "",
                    None,
                ]
            ),
            "segment": choice(SEGMENTS),
            "signup_date": random_date(),
        }

    def random_product() -> dict:
        return {
            "product_id": choice([None, *(f"P{rng.randrange(25)}" for _ in range(10))]),
            "product_name": choice(PRODUCT_NAMES),
            "category": choice(CATEGORIES),
            "subcategory": choice(["Tools", None]),
            "unit_price": choice([*PRICES, None]),
            "active": choice([True, True, False, None]),
        }

    def random_store() -> dict:
        return {
            "store_id": choice(["S1", "S2", "S3", None]),
            "store_name": choice(["Ann ann", "North", "north", None]),
            "region": choice(["Alberta", "Ontario", "ontario", None]),
        }

    def random_promotion() -> dict:
        start = choice(DAYS)
        return {
            "promo_id": choice([None, *(f"R{n}" for n in range(20))]),
            "promo_type": choice(["BOGO", "Bundle", "bundle", "None", None]),
            "discount_pct": choice([*DISCOUNTS, "20"]),
            "start_date": choice([None, *[day(start)] * 9]),
            "end_date": choice(
                [
                    None,
                    *(
                        day(start + duration)
                        for duration in (-3, 0, 2, 10, 10, 40, 90, 2_000_000)
                    ),
                ]
            ),
        }

    def random_sale() -> dict:
        return {
            **random_fact_keys(),
            "customer_key": skewed_choice(CUSTOMER_KEYS[8:], -1, None, None, None),
            "product_key": skewed_choice(PRODUCT_KEYS[4:], -1),
            "promo_key": skewed_choice([None, *PROMO_KEYS[2:]], -1),
            "order_id": skewed_choice(
                ["bulk", *(f"O{rng.randrange(num_sales // 4)}" for _ in range(30))],
                "",
                None,
                None,
            ),
            "qty": choice(["1", "1", "2", "3", "0.5", "0", "-1"]),
            "unit_price": choice(PRICES),
            "discount_pct": choice(DISCOUNTS),
        }

    def random_traffic_row() -> dict:
        counters = ("sessions", "page_views", "add_to_carts", "checkouts", "orders")
        values = {
            counter: choice([None, 0, 0, 1, 2, 7, 30, 2**33]) for counter in counters
        }
        return {
            **random_fact_keys(),
            "product_key": skewed_choice(PRODUCT_KEYS[4:], *PRODUCT_KEYS[:2], -1, None),
            **values,
        }

    def random_feed_message() -> dict:
        row = random_sale()
        columns = (
            "date_key",
            "customer_key",
            "product_key",
            "store_key",
            "promo_key",
            "order_id",
            "qty",
            "unit_price",
        )
        fields = [
            "" if row[column] is None else f"{row[column]}{choice(['', ' '])}"
            for column in columns
        ]
        fields += choice([[], [""], [" 0.25"], [" 0.25"], ["0.1", "extra"]])
        for _ in range(choice([0, 0, 0, 1, 2])):
            fields[rng.randrange(len(fields))] = choice(BAD_FIELDS)
        return {
            "line": choice([None, "", "|".join(fields[:7]), *["|".join(fields)] * 25])
        }

    def make_change_event(record: dict, id_column: str, hot_id: str) -> dict:
        changed_id = choice([hot_id, record[id_column], record[id_column]])
        return {**record, id_column: changed_id, "effective_date": random_date()}

    def simulate_delivery(
        rows: list[dict], key_column: str, time_column: str, interval: timedelta
    ) -> list[dict]:
        events = [
            {
                key_column: 3 * n,
                time_column: datetime(2024, 12, 30) + n * interval,
                **row,
            }
            for n, row in enumerate(rows)
        ]
        events_with_duplicates = events + rng.choices(events, k=len(events) // 5)
        return rng.sample(events_with_duplicates, len(events_with_duplicates))

    sales_days = [1, *rng.sample(DAYS, 200)]
    customers = [{"customer_key": key, **random_customer()} for key in CUSTOMER_KEYS]
    products = [{"product_key": key, **random_product()} for key in PRODUCT_KEYS]
    customers[8]["customer_id"], products[4]["product_id"] = "C0", "P0"
    channels = ["Online", "Online", "Retail", "online", "Retail", None]
    sales = [random_sale() for _ in range(num_sales)]
    for row in sales:
        if (
            row["date_key"] in map(day_key, sales_days[1:6])
            or row["product_key"] in PRODUCT_KEYS[5:7]
        ):
            row["discount_pct"] = None
    duplicates = rng.choices(sales, k=num_sales // 20) + [
        {**sales[0], "order_id": "stuck"}
    ] * (num_sales // 4)
    customer_changes = [
        make_change_event(random_customer(), "customer_id", "C0") for _ in range(400)
    ]
    product_changes = [
        make_change_event(random_product(), "product_id", "P0") for _ in range(400)
    ]
    return {
        "dim_date": [
            *make_date_rows(DAYS),
            {**make_date_rows(range(1, 2))[0], "date_key": 7, "year": 1999},
        ],
        "dim_customer": customers,
        "dim_product": products,
        "dim_store": [
            {"store_key": key, "channel": channel, **random_store()}
            for key, channel in zip(STORE_KEYS, channels)
        ],
        "dim_promotion": [
            {"promo_key": key, **random_promotion()} for key in PROMO_KEYS
        ],
        "fact_sales": rng.sample(sales + duplicates, len(sales + duplicates)),
        "fact_web_traffic": [random_traffic_row() for _ in range(num_sales // 3)],
        "sales_feed": simulate_delivery(
            [random_feed_message() for _ in range(600)],
            "message_id",
            "sent_at",
            timedelta(minutes=23),
        ),
        "customer_changes": simulate_delivery(
            customer_changes, "change_id", "recorded_at", timedelta(minutes=12)
        ),
        "product_changes": simulate_delivery(
            product_changes, "change_id", "recorded_at", timedelta(minutes=12)
        ),
    }
