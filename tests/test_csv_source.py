import datetime as dt

import pytest

from pricecast.sources.csv import clean_header_names, normalize_header, numeric_columns, read_report_csv, read_sales_csv

# made up for the test: a small delivered sales file in the original layout, odd rows included
CSV = """,Date,AveragePrice,Total Volume,4046,4225,4770,Total Bags,Small Bags,Large Bags,XLarge Bags,type,year,region
0,2031-02-02,2.5,1000.0,100.0,200.0,300.0,400.0,250.0,100.0,50.0,conventional,2031,Harbour
1,2031-02-09,3.5,900.0,90.0,180.0,270.0,360.0,225.0,90.0,45.0, Organic ,2031,Harbour
2,2031-13-09,4.5,1000.0,1.0,2.0,3.0,4.0,1.0,2.0,1.0,organic,2031,Harbour
3,2031-02-16,n/a,1.0,1.0,1.0,1.0,1.0,1.0,0.0,0.0,conventional,2031,Quarry
"""


def test_headers_normalise_and_drop():
    assert normalize_header(" Total Volume ") == "TotalVolume"
    assert normalize_header("XLarge Bags") == "XLargeBags"
    assert normalize_header("type") == "Type" and normalize_header("4046") == "4046"
    got = dict(clean_header_names(["", "year", "region", "Year"]))
    assert got == {"": None, "year": None, "region": "Region", "Year": "Year"}
    with pytest.raises(ValueError):
        clean_header_names(["Total Volume", "TotalVolume"])


def test_read_sales_csv(spark, scratch):
    path = f"{scratch}/sales.csv"
    with open(path, "w") as fh:
        fh.write(CSV)
    df = read_sales_csv(spark, path)
    assert df.columns == ["Date", "AveragePrice", "TotalVolume", "4046", "4225", "4770", "TotalBags", "SmallBags",
                          "LargeBags", "XLargeBags", "Type", "Region"]
    rows = {(r.Region, r.Type, r.Date): r for r in df.collect()}
    assert rows[("Harbour", "organic", dt.date(2031, 2, 9))].AveragePrice == 3.5
    assert rows[("Harbour", "organic", None)]["4770"] == 3.0  # month 13 is not a date
    assert rows[("Quarry", "conventional", dt.date(2031, 2, 16))].AveragePrice is None
    assert numeric_columns(df, exclude=("AveragePrice",)) == ["TotalVolume", "4046", "4225", "4770", "TotalBags",
                                                              "SmallBags", "LargeBags", "XLargeBags"]


def test_columns_go_by_each_files_own_header(spark, scratch):
    # made up for the test: one delivery whose files differ in order and columns
    files = {
        "a": "Date,AveragePrice,Total Volume,region,type,report_id\n2031-02-02,2.5,1000,Harbour,organic,1\n",
        "b": " Total Volume , AveragePrice,report_id ,Date,Comment,type,region\n900,3.5,2,2031-02-09,\"swapped,\nand longer\",organic,Harbour\n",
        "c": "region,report_id,Date,type,XLarge Bags\n",
        "d": "",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            file.write(text)
    got = {r.report_id: r for r in read_report_csv(spark, scratch).collect()}
    assert {i: (r.week_date, r.average_price, r.total_volume, r.region, r.xlarge_bags) for i, r in got.items()} == {
        1: ("2031-02-02", 2.5, 1000.0, "Harbour", None), 2: ("2031-02-09", 3.5, 900.0, "Harbour", None)
    }
    assert read_report_csv(spark, f"{scratch}/[cd].csv").count() == 0
    assert read_report_csv(spark, f"{scratch}/d.csv").count() == 0
    with open(f"{scratch}/e.csv", "w") as file:
        file.write("Total Volume,TotalVolume\n1,2\n")
    with pytest.raises(ValueError, match="TotalVolume"):
        read_report_csv(spark, scratch)
