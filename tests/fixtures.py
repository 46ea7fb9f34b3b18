"""Small hand-made inputs for unit tests.

The five-customer table is a made-up purchase history built for the tests:
a customer whose first basket is the fullest, a one-time buyer, a Sunday
shopper, one who returns after almost a year and one who buys ever more often.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

# (customer, month-day, stock code, quantity, price) in invoice order; all
# times are midnight in 2010 and each row is its own invoice except the three
# lines of customer 501 on 02-01.
FIVE_CUSTOMERS = [
    (501, "02-01", "11230", 4, 3),
    (501, "02-01", "47566", 1, 8),
    (501, "02-01", "11231", 2, 1),
    (501, "02-22", "47566", 2, 9),
    (501, "04-05", "90210", 1, 35),
    (501, "04-24", "11230", 6, 3),
    (502, "08-11", "62018", 3, 7),
    (503, "05-02", "21980", 1, 12),
    (503, "05-09", "21981", 5, 4),
    (503, "10-03", "62018", 2, 11),
    (504, "01-04", "90210", 2, 31),
    (504, "12-30", "47566", 10, 6),
    (505, "03-03", "33001", 1, 9),
    (505, "09-03", "47000", 3, 6),
    (505, "10-18", "33001", 2, 14),
    (505, "11-08", "11230", 7, 3),
    (505, "11-15", "33005", 1, 40),
]

LINE_SCHEMA = (
    "invoice string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, price decimal(18,4), customer_id bigint, country string, "
    "total_amount decimal(18,4), period string"
)


def five_customer_lines(spark: SparkSession) -> DataFrame:
    rows = []
    invoice = 0
    last = None
    for cust, md, code, qty, price in FIVE_CUSTOMERS:
        if (cust, md) != last:
            invoice += 1
            last = (cust, md)
        month, day = map(int, md.split("-"))
        ts = dt.datetime(2010, month, day)
        rows.append(
            (f"I{invoice:03d}", code, "item", qty, ts, Decimal(price), cust, "UK", Decimal(qty * price), "calibration")
        )
    return spark.createDataFrame(rows, LINE_SCHEMA)


def lines(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Lines from (customer, invoice, timestamp, stock code, quantity, price)."""
    out = [
        (inv, code, "item", qty, ts, Decimal(price), cust, "UK", Decimal(qty * price), "calibration")
        for cust, inv, ts, code, qty, price in rows
    ]
    return spark.createDataFrame(out, LINE_SCHEMA)
