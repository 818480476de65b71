"""New deliveries, stored tables and CSV fields of any form."""

import csv
import glob
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import raw_rows
from tillpoint import jobs
from tillpoint.schema import RAW_COLUMNS
from tillpoint.sources.csv_lines import load_sales_csv, read_csv_lines
from tillpoint.sources.sinks import export_reports
from tillpoint.sources.tables import read_sales


def test_a_new_delivery_replaces_old_results(spark, tmp_path):
    path = f"{tmp_path}/sales_data.parquet"
    raw_rows(spark, [{"TransactionAmount": 10}] * 3).write.parquet(path)
    assert jobs.sales_kpis(spark, str(tmp_path)).first()[0] == 30
    assert jobs.clean_sales(spark, str(tmp_path)).count() == 3
    raw_rows(spark, [{"TransactionAmount": 20}] * 4).write.mode("overwrite").parquet(path)
    assert jobs.sales_kpis(spark, str(tmp_path)).first()[0] == 80
    report = {r.report_name: r.row_count for r in jobs.sales_report_run(spark, str(tmp_path)).collect()}
    assert len(report) == 44 and jobs.clean_sales(spark, str(tmp_path)).count() == 4


def test_csv_fields_of_any_length_and_form(spark):
    def line(product):
        return "7,1,2023-01-01,10,Cash,1,0,A,Online,30,Male,1," + product + ",West,No,3,5,2,True"

    long = "x" * 100_000
    cases = {f'"{long},"': f"{long},", '"Lamp" XL': '"Lamp" XL', 'Lamp "a,b"': 'Lamp "a,b"', '"27"" screen, black"': '27" screen, black', '"' + '""' * 50_000 + '"': '"' * 50_000}
    lines = spark.createDataFrame([("f", i + 2, line(given)) for i, given in enumerate(cases)], "file_name string, line_no long, line string")
    result = load_sales_csv(lines)
    assert result.quarantine.count() == 0
    assert [r.ProductName for r in result.rows.orderBy("line_no").collect()] == list(cases.values())


def test_many_tasks_read_one_file(spark, tmp_path):
    rows = [f"row {i}" + "," * (i % 50) for i in range(20_000)]
    (tmp_path / "large.csv").write_bytes("\r\n".join(rows).encode())
    (tmp_path / "small.csv").write_text("a\n\nb\n")
    (tmp_path / "empty.csv").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    try:
        lines = read_csv_lines(spark, str(tmp_path))
        assert lines.where("file_name = 'large.csv'").select(F.spark_partition_id()).distinct().count() > 5
        found = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {("large.csv", i): row for i, row in enumerate(rows, 1)} | {("small.csv", 1): "a", ("small.csv", 2): "", ("small.csv", 3): "b"}


def test_results_stay_readable_after_a_rerun(spark, tmp_path):
    raw_rows(spark, [{}] * 3).write.parquet(f"{tmp_path}/sales_data.parquet")
    first = jobs.sales_cube(spark, str(tmp_path))
    rows = first.count()
    assert jobs.sales_cube(spark, str(tmp_path)).count() == rows == first.count()


def test_headed_csv_keeps_quotes_and_commas(spark, tmp_path):
    row = ["7", "1", "2023-01-01", "10", "Cash", "1", "0", "A", "Online", "30", "Male", "1", '27" screen, black', "West", "No", "3", "5", "2", "true"]
    with open(f"{tmp_path}/in.csv", "w", newline="") as f:
        csv.writer(f).writerows([RAW_COLUMNS, row])
    sales = read_sales(spark, f"{tmp_path}/in.csv", format="csv")
    assert (sales.first().ProductName, sales.first().Region) == ('27" screen, black', "West")
    export_reports({"products": sales.select("ProductName", "Region")}, f"{tmp_path}/out", format="csv")
    written = [r for name in glob.glob(f"{tmp_path}/out/products/*.csv") for r in csv.reader(open(name, newline=""))]
    assert written == [["ProductName", "Region"], ['27" screen, black', "West"]]


def test_categories_get_one_spelling(spark):
    from tillpoint.operators.spellings import category_spellings, standardize_categories

    raw = raw_rows(spark, [{"City": c, "CustomerGender": g, "Returned": "y"} for c, g in [("Café  B", "F"), ("Café B", "female"), ("café-b ", "M"), (" ", None), ("Z", "x")]])
    rows = standardize_categories(raw, category_spellings(raw)).orderBy("TransactionID").collect()
    assert [r.City for r in rows] == ["Café B"] * 3 + [None, "Z"]
    assert [r.CustomerGender for r in rows] == ["Female", "Female", "Male", None, "x"] and {r.Returned for r in rows} == {"Yes"}
