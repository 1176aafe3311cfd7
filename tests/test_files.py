"""CSV round trip and whole-file export scans."""

from __future__ import annotations

import os

from shelfscope.plans import file_jobs
from shelfscope.plans.inputs import cleaned
from shelfscope.workspace import table_path


def test_round_trip_keeps_titles(spark, odd_dir):
    back = {r["asin"]: r for r in file_jobs.export_cleaned_csv(spark, odd_dir).collect()}
    orig = {r["asin"]: r for r in cleaned(spark, odd_dir).products.collect()}
    assert back.keys() == orig.keys()
    tricky = [a for a, r in orig.items() if r["title"] and any(c in r["title"] for c in '",\n\r')]
    assert tricky
    for a in tricky:
        assert back[a]["title"] == orig[a]["title"]


def test_whole_file_scan_keeps_broken_records(spark):
    # Made-up export file: a title with a line break, a repeated header and padding.
    header = ("asin,title,stars,reviews,price,listPrice,categoryName,isBestSeller,boughtInLastMonth,"
              "discount_percent,popularity_score,price_diff")
    text = "\n".join([
        header,
        'Z1,"Two-line\ntitle, 3"" x 2""",4.5,10,9.99,0.0,Kitchen,1,50,-inf,45.0,-9.99',
        header,
        '  Z2 , plain ,abc,1,5,5,Garden ,0,0,0,0,0',
    ])
    folder = table_path(spark, "test_export_files")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "export_a.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    rows = {r["asin"]: r for r in file_jobs.scan_export_files(spark, folder).collect()}
    assert set(rows) == {"Z1", "Z2"}
    assert rows["Z1"]["title"] == 'Two-line\ntitle, 3" x 2"'
    assert rows["Z1"]["isBestSeller"] is True and rows["Z1"]["discount_percent"] is None
    assert rows["Z2"]["stars"] is None and rows["Z2"]["categoryName"] == "Garden"
    assert rows["Z2"]["file_name"] == "export_a.csv"


def test_raw_listings_csv_keeps_file_order(spark):
    from shelfscope.operators.cleaning import clean_listings
    from shelfscope.sources.listings import read_listings_csv

    # Made-up scraped rows: a multi-line title, a later copy of P1, a bad number.
    text = "\n".join([
        "asin,title,imgUrl,productURL,stars,reviews,price,listPrice,categoryName,isBestSeller,boughtInLastMonth",
        'P1,"Lamp, 3"" shade\nwith cord",i,u,4.5,10,20.0,25.0,Home  Lighting,True,50',
        "P2,Mug,i,u,abc,3,5.0,0,Kitchen,False,0",
        "P1,Later copy,i,u,1.0,1,1.0,1.0,Kitchen,False,999",
    ])
    folder = table_path(spark, "test_raw_csv")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-a.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    raw = read_listings_csv(spark, folder)
    rows = raw.orderBy("row_id").collect()
    assert [r["asin"] for r in rows] == ["P1", "P2", "P1"]
    assert rows[0]["title"] == 'Lamp, 3" shade\nwith cord' and rows[1]["stars"] is None
    got = {r["asin"]: r for r in clean_listings(raw).products.collect()}
    assert got["P1"]["categoryName"] == "Home Lighting" and got["P1"]["boughtInLastMonth"] == 50


def test_raw_listings_csv_orders_rows_across_files(spark):
    from shelfscope.sources.listings import read_listings_csv

    header = "asin,title,imgUrl,productURL,stars,reviews,price,listPrice,categoryName,isBestSeller,boughtInLastMonth"
    folder = table_path(spark, "test_raw_csv_files")
    os.makedirs(folder, exist_ok=True)
    # Made-up rows; the same code appears in both files, the earlier file must win.
    for name, asins in (("b.csv", ["X2", "X1"]), ("a.csv", ["X1", "X3"])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join([header] + [f"{a},{name},i,u,4.0,1,1.0,1.0,Cat,False,0" for a in asins]))
    rows = read_listings_csv(spark, folder).orderBy("row_id").collect()
    assert [(r["asin"], r["title"]) for r in rows] == [("X1", "a.csv"), ("X3", "a.csv"), ("X2", "b.csv"), ("X1", "b.csv")]
