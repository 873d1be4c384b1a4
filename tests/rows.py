"""Small sales tables built by the tests. The seed documents and the inline example are the
ones that the sales collection starts with; the tests make up all other rows."""

from __future__ import annotations

import datetime as dt

from tillroll.schema import RECORD_COLUMNS, RECORD_SCHEMA


def records(spark, rows: list[dict], partitions: int | None = None):
    """A sale_records-shaped DataFrame; unspecified columns are null, and
    each row gets a distinct sale_id and capture time unless given."""
    full = []
    for i, row in enumerate(rows):
        base = {c: None for c in RECORD_COLUMNS}
        base["sale_id"] = f"{i:024x}"
        base["exported_at"] = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=5 * i)
        base.update(row)
        full.append(tuple(base[c] for c in RECORD_COLUMNS))
    df = spark.createDataFrame(full, RECORD_SCHEMA)
    return df.repartition(partitions) if partitions else df


# The ten seed documents of the sales collection: (sale_id, user_id,
# product_id, product_name, quantity, unit_price, total_amount, sale_date, category).
SEED_DOCUMENTS = [
    ("S001", "U001", "P001", "Laptop Dell XPS", 1, 1299.99, 1299.99, "2024-01-15", "Electronics"),
    ("S002", "U002", "P002", "iPhone 15 Pro", 1, 999.99, 999.99, "2024-01-16", "Electronics"),
    ("S003", "U001", "P003", "Nike Air Max", 2, 129.99, 259.98, "2024-01-17", "Sports"),
    ("S004", "U003", "P004", 'Samsung TV 55"', 1, 799.99, 799.99, "2024-01-18", "Electronics"),
    ("S005", "U002", "P005", "Adidas T-Shirt", 3, 29.99, 89.97, "2024-01-19", "Clothing"),
    ("S006", "U004", "P006", "MacBook Pro M3", 1, 1999.99, 1999.99, "2024-01-20", "Electronics"),
    ("S007", "U001", "P007", "Basketball", 1, 49.99, 49.99, "2024-01-21", "Sports"),
    ("S008", "U003", "P008", "Levi's Jeans", 2, 79.99, 159.98, "2024-01-22", "Clothing"),
    ("S009", "U005", "P009", "Sony Headphones", 1, 299.99, 299.99, "2024-01-23", "Electronics"),
    ("S010", "U002", "P010", "Running Shoes", 1, 89.99, 89.99, "2024-01-24", "Sports"),
]
SEED_FIELDS = [
    "sale_id", "user_id", "product_id", "product_name", "quantity", "unit_price",
    "total_amount", "sale_date", "category",
]

# The eight-row inline example: (user_id, product, amount, category).
INLINE_EXAMPLE = [
    ("user1", "laptop", 1200.0, "electronics"),
    ("user2", "phone", 800.0, "electronics"),
    ("user1", "book", 25.0, "books"),
    ("user3", "shirt", 50.0, "clothing"),
    ("user2", "laptop", 1200.0, "electronics"),
    ("user3", "book", 30.0, "books"),
    ("user1", "phone", 800.0, "electronics"),
    ("user2", "shirt", 45.0, "clothing"),
]


def seed_records(spark):
    return records(spark, [dict(zip(SEED_FIELDS, r)) for r in SEED_DOCUMENTS])


def inline_records(spark):
    return records(
        spark,
        [
            {"user_id": u, "product_name": p, "total_amount": a, "category": c}
            for u, p, a, c in INLINE_EXAMPLE
        ],
    )
