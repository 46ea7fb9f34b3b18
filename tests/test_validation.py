"""Each data-quality check fails on its own, and the gate acts on failures only."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.operators import quality
from tests.fixtures import LINE_SCHEMA

BOUNDS = quality.Bounds(
    min_customers=2, max_customers=3, min_revenue=10, max_revenue=1000, min_calibration_customers=2, min_holdout_customers=1
)
GOOD = [
    ("a1", "p1", "item", 2, dt.datetime(2010, 3, 1), Decimal(5), 1, "UK", Decimal(10), "calibration"),
    ("a2", "p2", "item", 1, dt.datetime(2011, 6, 30, 23), Decimal(8), 2, "UK", Decimal(8), "calibration"),
    ("a3", "p1", "item", 3, dt.datetime(2011, 7, 1), Decimal(5), 1, "UK", Decimal(15), "holdout"),
]
INVOICE, QUANTITY, DATE, PRICE, CUSTOMER, TOTAL, PERIOD = 0, 3, 4, 5, 6, 8, 9


def changed(row: int, column: int, value) -> list[tuple]:
    rows = [list(r) for r in GOOD]
    rows[row][column] = value
    return [tuple(r) for r in rows]


@pytest.mark.parametrize(
    ("rows", "failed"),
    [
        (GOOD, {}),
        (changed(2, CUSTOMER, None), {"null_customer_id": "1", "holdout_customers": "0"}),
        (changed(0, DATE, None), {"null_invoice_date": "1"}),
        (changed(0, QUANTITY, None), {"null_quantity": "1"}),
        (changed(0, PRICE, None), {"null_price": "1"}),
        (changed(0, QUANTITY, 0), {"nonpositive_quantity": "1"}),
        (changed(0, PRICE, Decimal(-1)), {"nonpositive_price": "1"}),
        (changed(0, TOTAL, Decimal(0)), {"nonpositive_total_amount": "1"}),
        (changed(0, DATE, dt.datetime(2009, 11, 30, 23, 59)), {"min_date": "2009-11-30 23:59:00"}),
        (changed(2, DATE, dt.datetime(2011, 12, 10, 0, 1)), {"max_date": "2011-12-10 00:01:00"}),
        (changed(1, CUSTOMER, 1), {"customer_count": "1", "calibration_customers": "1"}),
        (changed(1, DATE, dt.datetime(2011, 7, 1)), {"calibration_max_date": "2011-07-01 00:00:00"}),
        (changed(2, DATE, dt.datetime(2011, 6, 30)), {"holdout_min_date": "2011-06-30 00:00:00"}),
        (changed(2, PERIOD, None), {"holdout_min_date": "null", "holdout_customers": "0"}),
        (GOOD + GOOD[:1], {"duplicate_rows": "2"}),
        (changed(0, TOTAL, Decimal(5000)), {"total_revenue": "5023.0000"}),
    ],
)
def test_one_fault_at_a_time(spark, rows, failed):
    report = quality.validation_report(spark.createDataFrame(rows, LINE_SCHEMA), BOUNDS)
    found = {r["check"]: r for r in report.collect()}
    assert len(found) == 19
    assert {name: r["observed"] for name, r in found.items() if r["status"] != "PASS"} == failed
    soft = {name for name, r in found.items() if r["status"] == "WARN"}
    assert soft == failed.keys() & {"duplicate_rows", "total_revenue"}
    if failed.keys() - soft:
        with pytest.raises(quality.ValidationError, match=min(failed.keys() - soft)):
            quality.raise_on_failure(report)
    else:
        quality.raise_on_failure(report)


def test_types_are_checked(spark):
    lines = spark.createDataFrame(GOOD, LINE_SCHEMA)
    text = lines.withColumns({c: F.col(c).cast("string") for c in ("invoice_date", "quantity", "price")})
    status = {r["check"]: r["status"] for r in quality.validation_report(text, BOUNDS).collect()}
    assert {name for name, s in status.items() if s == "FAIL"} >= {"type_invoice_date", "type_quantity", "type_price"}
