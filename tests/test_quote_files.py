"""Folders of CSV quote files.  All quotes are made up for the tests."""

import datetime as dt
from pathlib import Path

import pytest

from quantfold.operators.panel import select_fields
from quantfold.plans.store_jobs import quote_files_to_store
from quantfold.sources.quote_files import read_quote_files

DAY = [dt.date(2024, 1, d) for d in range(1, 9)]


@pytest.fixture
def folder(scratch):
    for name, text in {
        "000001.csv": "date,Close , volume\n2024-01-02,1.5,\n2024-01-05,2,4\n",
        "a&b 1+2%é.csv": "date,close,vwap\n2024-01-04,7,1\n",
        "later/many.csv": 'volume,"symbol",DATE\n5,000002 ,2024-01-03\n6,000001,2024-01-06\n',
        "empty.csv": "", "header only.csv": "date,close\n", "notes.txt": "not a quote",
    }.items():
        path = Path(scratch, name)
        path.parent.mkdir(exist_ok=True)
        path.write_text(text)
    return scratch


def test_files_with_different_columns_are_one_table(spark, folder):
    rows = read_quote_files(spark, folder)
    assert rows.columns[:2] == ["symbol", "date"] and set(rows.columns[2:]) == {"close", "volume", "vwap"}
    assert sorted(map(tuple, rows.select("symbol", "date", "close", "volume", "vwap").collect())) == [
        ("000001", DAY[1], 1.5, None, None), ("000001", DAY[4], 2.0, 4.0, None), ("000001", DAY[5], None, 6.0, None),
        ("000002", DAY[2], None, 5.0, None), ("A&B 1+2%É", DAY[3], 7.0, None, 1.0),
    ]
    assert {r.symbol for r in read_quote_files(spark, folder, max_files=1).collect()} == {"000001"}


def test_store_of_chosen_fields(spark, folder):
    panel = quote_files_to_store(spark, folder, "volume , CLOSE,unknown")
    assert panel.columns == ["symbol", "date", "session", "volume", "close"]
    # The calendar has the 2nd to 6th; 000001 has no quote on the 3rd and 4th.
    assert [tuple(r)[1:] for r in panel.where("symbol = '000001'").orderBy("date").collect()] == [
        (DAY[1], 0, None, 1.5), (DAY[2], 1, None, None), (DAY[3], 2, None, None), (DAY[4], 3, 4.0, 2.0), (DAY[5], 4, 6.0, None)]


def test_malformed_date_or_other_files_fail(spark, folder):
    with pytest.raises(ValueError):
        read_quote_files(spark, folder, ".txt")
    with pytest.raises(FileNotFoundError):
        read_quote_files(spark, folder, ".parquet")
    Path(folder, "000009.csv").write_text("date,close\n2024-13-45,1\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        quote_files_to_store(spark, folder)


def test_parquet_files_named_after_their_symbol(spark, scratch):
    import pandas as pd

    pd.DataFrame({"date": [DAY[0]], "close": [3.0]}).to_parquet(f"{scratch}/000007.parquet")
    pd.DataFrame({"date": ["2024-01-02"], "low": [2]}).to_parquet(f"{scratch}/000008.parquet")
    with pytest.raises(Exception, match="date"):  # one is text: files that disagree on a type don't mix
        read_quote_files(spark, scratch, ".parquet").collect()
    assert [tuple(r) for r in read_quote_files(spark, f"{scratch}/000007.parquet", ".parquet").collect()] == [("000007", DAY[0], 3.0)]


def test_field_lists(spark):
    rows = spark.createDataFrame([("A", DAY[0], 1.0, 2.0, 3.0)], "symbol string, date date, Open double, close double, LOW double")
    names = lambda **lists: select_fields(rows, **lists).columns[2:]
    assert names() == ["open", "close", "low"] and names(exclude=[" Close "]) == ["open", "low"]
    assert names(include="low, OPEN,none", exclude="low") == ["low", "open"]
