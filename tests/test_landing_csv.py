"""Reading landed CSV files: headers aligned by name, listing rules, line numbers."""

from __future__ import annotations

import os
import random

from duka.operators.durable import scratch_path
from duka.sources.landing import listed_lines
from duka.sources.landing_csv import read_landing_csv

HEADER = "transaction_id,transaction_date,shop_name,county,product_category,quantity,unit_price,total_amount,payment_method,mpesa_ref,customer_phone"
SWAPPED = "transaction_date,transaction_id,shop_name,county,product_category,quantity,unit_price,total_amount,payment_method,mpesa_ref,customer_phone"
NO_REF = "transaction_id,transaction_date,shop_name,county,product_category,quantity,unit_price,total_amount,payment_method,customer_phone"

# Made-up landed objects: key -> file text.
OBJECTS = {
    "raw/2026/01/sales_2026_01_000.csv": HEADER + "\nT1,2026-01-02 07:00:00,\"Shop \"\"B\"\", Ltd\",North,Clothing,1,5.00,5.00,M-Pesa,MP1,0711\nT2,2026-01-03 08:00:00,Shop A,South,Food,2,3.00,6.00,Cash,,0712\n",
    "raw/late/b/sales_2026_01_001.csv": SWAPPED + "\n2026-01-09 09:00:00,T3,Shop C,East,Home,1,1.00,1.00,Card,NA,0713\n",
    "raw/2026/02/sales_2026_02_000.csv": NO_REF + "\nT4,2026-02-01 10:00:00,Shop D,West,Toys,3,2.00,6.00,Cash,0714\nT5,2026-02-01 11:00:00,Shop D,West,Toys,1,2.00,2.00,Cash\n",
    "raw/2026/02/sales_2026_02_001.csv": HEADER + "\n",
    "raw/2026/02/sales_2026_02_002.CSV": HEADER + "\nX1,2026-02-01 10:00:00,S,W,T,1,1,1,Cash,,07\n",
    "raw/2026/02/sales_2026_02_003.csv.tmp": HEADER + "\nX2,2026-02-01 10:00:00,S,W,T,1,1,1,Cash,,07\n",
}


def test_reads_by_header_name_in_arrival_order(spark):
    root = scratch_path(spark, "bucket")
    for key, text in OBJECTS.items():
        path = os.path.join(root.replace("file:", ""), key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    got = {(r.source_file, r.line_no): r for r in listed_lines(read_landing_csv(spark, root)).collect()}
    assert set(got) == {
        ("raw/2026/01/sales_2026_01_000.csv", 1), ("raw/2026/01/sales_2026_01_000.csv", 2),
        ("raw/late/b/sales_2026_01_001.csv", 1),
        ("raw/2026/02/sales_2026_02_000.csv", 1), ("raw/2026/02/sales_2026_02_000.csv", 2),
    }
    t1 = got[("raw/2026/01/sales_2026_01_000.csv", 1)]
    assert (t1.transaction_id, t1.shop_name, t1.mpesa_ref) == ("T1", 'Shop "B", Ltd', "MP1")
    t3 = got[("raw/late/b/sales_2026_01_001.csv", 1)]
    assert (t3.transaction_id, t3.transaction_date, t3.mpesa_ref) == ("T3", "2026-01-09 09:00:00", None)
    t4 = got[("raw/2026/02/sales_2026_02_000.csv", 1)]
    assert (t4.transaction_id, t4.mpesa_ref, t4.customer_phone) == ("T4", None, "0714")
    t5 = got[("raw/2026/02/sales_2026_02_000.csv", 2)]
    assert t5.customer_phone is None and t5.payment_method == "Cash"


def test_line_numbers_survive_many_splits(spark):
    root = scratch_path(spark, "bucket")
    key = "raw/2026/03/sales_2026_03_000.csv"
    path = os.path.join(root.replace("file:", ""), key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    # A made-up file of 60,000 lines, long enough to be read as many splits.
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "\n")
        for i in range(1, 60001):
            f.write(f"T{i % 997},2026-03-01 10:00:00,Shop {i},North,Food,1,1.00,{i}.00,Cash,,07{i:08d}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        lines = read_landing_csv(spark, root)
        got = {r.line_no: r.total_amount for r in lines.select("line_no", "total_amount").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 60000
    assert all(got[i] == f"{i}.00" for i in range(1, 60001))


def test_quoted_line_breaks_across_splits_read_as_by_one_task(spark):
    """Many tasks find the same rows as Spark's reader of whole files does."""
    rnd = random.Random(11)
    root = scratch_path(spark, "bucket")
    # Made-up cells with quotes, commas, line breaks and stray quotes inside plain cells.
    cells = ["", "a", '12" pipe', '"x, y"', '"say ""hi"""', '"one\ntwo"', '"\n\n"', '"a"",\n""b"', '"\r\n"', '""', "long " * 9]
    wide = "transaction_id,shop_name,county"
    for n in range(6):
        path = os.path.join(root.replace("file:", ""), f"raw/f{n}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        some = cells if n % 2 else [c for c in cells if "\n" not in c]
        lines = [",".join([f"T{i}", rnd.choice(some), rnd.choice(some)]) + rnd.choice(["", "", "\n"] if n > 2 else [""]) for i in range(150)]
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join([wide, *lines]) + ("\n" if n else ""))
    whole = spark.read.option("multiLine", "true").option("escape", '"').option("header", "true").option("recursiveFileLookup", "true")
    want = sorted((r.file_name, *map(str, r[1:])) for r in whole.csv(root).selectExpr("_metadata.file_name", *wide.split(",")).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        got = read_landing_csv(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(want) == 900
    assert sorted((r.source_file.split("/")[-1], str(r.transaction_id), str(r.shop_name), str(r.county)) for r in got) == want
    assert all(r.transaction_id == f"T{r.line_no - 1}" for r in got)
