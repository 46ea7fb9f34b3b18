"""Extracts exported to CSV files come back exactly."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException

from patronage.sources import extracts

# Made-up lines; the second file has its columns in another order and other header spellings.
FIRST = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    '700001,31001A," two\nlines, ""quoted"" ",3,2010-02-03 09:10:00,1.25,18001.0,Malta\n'
    '700002,31002,"",-1,,,,Malta\n'
)
SECOND = (
    " country ,PRICE,invoice,stock_code,customer_id,invoice_date,quantity,description\n"
    "Élysée,0.1,C700003,m,18002,2010-02-04 00:00:00,9000000000,\n"
)


def write(folder, *texts) -> str:
    folder.mkdir()
    for i, text in enumerate(texts):
        (folder / f"part-{i}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_text_types_and_order(spark, tmp_path):
    rows = extracts.read_csv_extract(spark, write(tmp_path / "a", FIRST, SECOND)).orderBy("line_order").drop("line_order")
    assert [tuple(r) for r in rows.collect()] == [
        ("700001", "31001A", ' two\nlines, "quoted" ', 3, dt.datetime(2010, 2, 3, 9, 10), 1.25, 18001, "Malta"),
        ("700002", "31002", "", -1, None, None, None, "Malta"),
        ("C700003", "m", None, 9_000_000_000, dt.datetime(2010, 2, 4), 0.1, 18002, "Élysée"),
    ]


@pytest.mark.parametrize(("old", "new"), [("18001.0", "18001.5"), (",3,", ",3.5,"), ("1.25", "cheap"), ("2010-02-03 09:10:00", "soon")])
def test_values_that_do_not_fit_fail(spark, tmp_path, old, new):
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        extracts.read_csv_extract(spark, write(tmp_path / "a", FIRST.replace(old, new))).collect()


def test_missing_parts_are_named(spark, tmp_path):
    with pytest.raises(ValueError, match="customer_id"):
        extracts.read_csv_extract(spark, write(tmp_path / "a", FIRST, SECOND.replace("customer_id", "buyer")))
    with pytest.raises(FileNotFoundError, match="nowhere"):
        extracts.load_csv_extracts(spark, str(tmp_path / "nowhere"), str(tmp_path / "a"))
