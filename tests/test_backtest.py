"""Rolling back-tests: what counts as history and as outcome, and no look ahead."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.operators import backtest, rfm

CUTOFFS = [dt.date(2011, 3, 31), dt.date(2011, 6, 30)]
LINES = "customer_id long, invoice_date timestamp_ntz, total_amount decimal(18,4)"


def line(customer: int, when: str, amount: str | None):
    return customer, dt.datetime.fromisoformat(when), None if amount is None else Decimal(amount)


def test_histories_and_outcomes(spark):
    lines = spark.createDataFrame([
        line(1, "2011-03-01 09:00", "10"), line(1, "2011-03-31 23:59", "20"),
        # The day after the cutoff, twice; the last day of the horizon; the day after that.
        line(1, "2011-04-01 00:00", "5"), line(1, "2011-04-01 18:00", None), line(1, "2011-04-30 23:59", "7"), line(1, "2011-05-01 00:00", "9"),
        # Known only from the second cutoff on.
        line(2, "2011-04-02 10:00", "40"),
        (3, None, Decimal(1)),
    ], LINES)
    found = backtest.histories(rfm.purchase_days(lines), CUTOFFS, [30, 60]).orderBy("fold", "customer_id")
    columns = ["fold", "customer_id", "frequency", "recency", "T", "monetary_value", "bought_30", "spent_30", "bought_60", "spent_60"]
    assert [tuple(r) for r in found.select(columns).collect()] == [
        (0, 1, 1, 30, 30, 20.0, 2, 12, 3, 21),
        (1, 1, 4, 61, 121, 10.25, 0, 0, 0, 0),
        (1, 2, 0, 0, 89, 0.0, 0, 0, 0, 0),
    ]


def invented_lines(spark):
    draw = random.Random(7)
    start = dt.datetime(2010, 9, 1, 12)
    rows = []
    for customer in range(150):
        day = draw.randrange(200)
        while day < 360 and draw.random() < 0.85:
            rows.append((customer, start + dt.timedelta(days=day), Decimal(draw.randrange(5, 90))))
            day += 1 + int(draw.expovariate(1 / 40))
    return spark.createDataFrame(rows, LINES)


def test_later_lines_change_no_forecast(spark):
    lines = invented_lines(spark)
    until = dt.date(2011, 8, 1)
    whole = backtest.rolling_backtest(lines, CUTOFFS, [30, 90], until).orderBy("cutoff", "horizon_days").collect()
    assert [(r["cutoff"], r["horizon_days"]) for r in whole] == [(CUTOFFS[0], 30), (CUTOFFS[0], 90), (CUTOFFS[1], 30)]
    known = lines.where(F.to_date("invoice_date") <= F.lit(CUTOFFS[0]))
    early = backtest.rolling_backtest(known, CUTOFFS[:1], [30, 90], until).orderBy("horizon_days").collect()
    for then, now in zip(early, whole):
        assert then["customers"] == now["customers"] == known.select("customer_id").distinct().count()
        assert then["predicted_purchases"] == pytest.approx(now["predicted_purchases"], rel=1e-6)
        assert then["predicted_revenue"] == pytest.approx(now["predicted_revenue"], rel=1e-6)
        assert then["actual_purchases"] == 0 < now["actual_purchases"]
