"""A small synthetic marketplace dataset covering the data quality issues of the raw tables.

It includes nulls in every nullable column, NaN, negative and zero amounts, frequent ties,
duplicate rows, orphaned foreign keys, and skewed keys that account for a third of a table.
Only the primary keys are guaranteed to be valid.
"""

import random
from datetime import datetime, timedelta

from tests.support import write_tables

NAN = float("nan")
STATES = ["AA", "AA", "AA", "BB", "bb", "Ñ", "CC ", ""]
ZIPS = ["00100", "00100", "00200", "10300", "99999", "5"]
CATEGORIES = ["casa", "moda", "lar", "sem_nome", "ausente", "Casa"]
PAYMENT_TYPES = ["voucher", "boleto", "Pix"]
COMMENTS = [
    "",
    "NA",
    " \t",
    'good, "very"\r\ngood\\',
    "\xa0bad\u2003",
    "not good 📦",
    "null",
]


def write_messy_marketplace(folder, seed=1, n_orders=160):
    """Write all raw tables for about ``n_orders`` orders and return the folder."""
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def pick(values, null_rate=0.1):
        return maybe_null(rng.choice(values), null_rate)

    def skewed_key(prefix, max_id, null_rate=0.05):
        number = 0 if rng.random() < 1 / 3 else rng.randrange(max_id + 1)
        return maybe_null(f"{prefix}{number:03}", null_rate)

    def random_amount():
        return pick(
            [0, 10, 10, 11, 20, 100, 110, -5, rng.randrange(30_000) / 100], 0.15
        )

    def make_order(order_id):
        # The base timestamp falls in New York's daylight saving time gap.
        purchased_at = datetime(2023, 3, 12, 2, 30) + timedelta(
            days=rng.choice([0, rng.randrange(600)])
        )
        delivery_days = rng.choice(
            [0, 90, -0.5, 90.5, rng.uniform(1, 30), rng.uniform(1, 30)]
        )
        estimated_delivery = purchased_at.replace(hour=0, minute=0) + timedelta(
            days=rng.choice([0, 10, 20])
        )
        status = pick(
            ["delivered"] * 8 + ["canceled", "Delivered", " delivered "], 0.05
        )
        customer_id = (
            skewed_key("c", n_orders) if rng.random() < 0.2 else f"c{order_id[1:]}"
        )
        timestamps = (
            maybe_null(purchased_at),
            maybe_null(purchased_at + timedelta(days=delivery_days)),
            maybe_null(estimated_delivery),
        )
        return (order_id, customer_id, status, *timestamps)

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    n_products = n_orders // 3
    n_sellers = n_orders // 15
    item_order_ids = [skewed_key("o", n_orders, 0) for _ in range(3 * n_orders)]
    review_dates = [
        datetime(2024, 1, 1) + timedelta(days=day) for day in range(0, 300, 7)
    ]
    update_dates = [datetime(2025, 1, day) for day in (1, 2, 3)]
    return write_tables(
        folder,
        customers=[
            (
                f"c{n:03}",
                skewed_key("u", n_orders // 2),
                pick(ZIPS),
                pick(["são", "Sao"]),
                pick(STATES),
            )
            for n in range(n_orders)
        ],
        market_orders=[make_order(f"o{n:03}") for n in range(n_orders)],
        order_items=[
            (
                order_id,
                item_order_ids[: n + 1].count(order_id),
                skewed_key("p", n_products),
                skewed_key("s", n_sellers),
            )
            + (random_amount(), random_amount())
            for n, order_id in enumerate(item_order_ids)
        ],
        order_payments=with_duplicates(
            [
                (
                    skewed_key("o", n_orders),
                    pick(PAYMENT_TYPES, 0.2),
                    pick([0, 1, 7]),
                    random_amount(),
                )
                for _ in range(3 * n_orders)
            ]
        ),
        order_reviews=with_duplicates(
            [
                (
                    skewed_key("o", n_orders),
                    pick(range(1, 6)),
                    pick(COMMENTS, 0.3),
                    pick(review_dates),
                    pick(review_dates),
                )
                for _ in range(3 * n_orders)
            ]
        ),
        products=[
            (
                f"p{n:03}",
                pick(CATEGORIES),
                pick([5, 40]),
                pick([100, 900]),
                pick([1, 2]),
            )
            + tuple(pick([NAN, 0.0, 12.0, 30.5, 700.0]) for _ in range(4))
            for n in range(n_products)
        ],
        sellers=[
            (f"s{n:03}", pick(ZIPS), pick(["rio "]), pick(STATES))
            for n in range(n_sellers)
        ],
        geolocation=with_duplicates(
            [
                (pick(ZIPS[:4] + [f"7{rng.randrange(30):04}"]),)
                + tuple(
                    pick([NAN, 0.0] + [rng.uniform(-40, -20)] * 6) for _ in range(2)
                )
                + (pick(["são", "sao", "Sao", "𝐒", "ｓ"]), pick(STATES))
                for _ in range(2 * n_orders)
            ]
        ),
        category_translation=[
            ("casa", "home"),
            ("lar", "home"),
            ("moda", "fashion"),
            ("sem_nome", None),
            ("ociosa", "idle"),
        ],
        order_updates=with_duplicates(
            [
                (
                    n,
                    rng.choice(update_dates),
                    *make_order(skewed_key("o", n_orders + 9, 0)),
                )
                for n in range(n_orders)
            ]
        ),
        shoppers=with_duplicates(
            [
                (
                    pick([2**40 + n, 2**40]),
                    pick([18, 18, 18, 30, 45, 70]),
                    pick(["Female", "Male", "male"]),
                    pick(
                        ["Hat", "hat", "Boot", "Écharpe", "Bag", "Coat", "Sock", "Tie"]
                    ),
                    category := pick(["Wear", "Wear", "Feet", "Unrated"]),
                    random_amount(),
                    (
                        None
                        if category == "Unrated"
                        else pick([NAN, 1.0, 3.8, 3.9, 4.1], 0.3)
                    ),
                    pick(["Yes", "No"]),
                    pick(["Standard", "Express", "express", " Standard"]),
                    pick(["Yes", "No", "yes"]),
                    pick(["Yes", "No"]),
                    pick([-1, 0, 1, 2, 5, 6, 10, 11]),
                    pick(
                        [
                            "Weekly",
                            "weekly",
                            "Bi-Weekly",
                            "Every 3 Months",
                            'it\'s; "never"',
                        ]
                    ),
                )
                for n in range(n_orders)
            ]
        ),
    )
