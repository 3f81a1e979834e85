"""Small landed feeds built by the tests, written as the landing's Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from basketlake.schemas import FEED_DDL

T0 = dt.datetime(2026, 12, 1, 2, 0, 0)


def thumb(category: str) -> str:
    return f"https://img.example/products/images/{category}/thumbnail.png"


def user(uid, first, last, gender, age, street, city, postal):
    address = None if street is None and city is None and postal is None else \
        (street, city, None, postal, None)
    return (uid, first, last, gender, age, None, None, None, address)


def product(pid, title, category, brand, price):
    return (pid, title, None, category, brand, None if price is None else Decimal(price),
            None, None, None, None, None, thumb(category or "none"), None)


def line(pid, title, price, quantity, category=None, thumbnail=None):
    return (pid, title, None if price is None else Decimal(price), quantity, None,
            thumbnail if thumbnail is not None else thumb(category))


def cart(cid, user_id, total, lines):
    return (cid, user_id, None if total is None else Decimal(total), None, lines)


def landed(records, page=0, fetch_id=1, fetched_at=T0, start_pos=0):
    """Attach landing columns: one page, positions in order."""
    return [rec + (page, start_pos + i, fetch_id, fetched_at) for i, rec in enumerate(records)]


def write_landing(spark, root: str, users=(), products=(), carts=(), fetches=()) -> str:
    """Write feed tables (rows with landing columns) under ``root``; returns ``root``."""
    os.makedirs(root, exist_ok=True)
    for table, rows in (("feed_users", users), ("feed_products", products), ("feed_carts", carts),
                        ("fetch_log", fetches)):
        spark.createDataFrame(list(rows), FEED_DDL[table]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{table}.parquet")
    return root


# The hand-computed shop: two feed users (one listed twice), four catalogue
# products around the 50.00 threshold, four carts (one empty) naming users and
# products the feeds lack.
HAND_USERS = landed([
    user(1, "Ada", "Stone", "female", 30, "1 Elm St", "Reno", "01234"),
    user(2, "Bo", "Reed", "male", 41, "2 Oak St", "Waco", "76701"),
    user(1, "Later", "Copy", "female", 31, "3 Ash St", "Erie", "16501"),
])
HAND_PRODUCTS = landed([
    product(10, "Desk", "furniture", "Acme", "120.00"),
    product(11, "Mug", "kitchen", "Acme", "50.00"),
    product(12, "Lamp", "lighting", None, "60.00"),
    product(13, "Fan", "appliances", "Breeze", "45.00"),
])
HAND_CARTS = landed([
    cart(100, 1, "340.00", [line(10, "Desk", "120.00", 2, "office"), line(11, "Mug", "50.00", 2, "kitchen")]),
    cart(101, 1, "80.01", [line(20, "\tPhone ", "80.01", 1, "phones")]),
    cart(102, 9, "235.00", [line(20, "Phone B", "90.00", 2, "gadgets"), line(13, "Fan", "55.00", 1, "fans")]),
    cart(103, 8, "0.00", []),
])


def hand_landing(spark, root: str) -> str:
    return write_landing(spark, root, HAND_USERS, HAND_PRODUCTS, HAND_CARTS)
