"""Loading exported CSV files line by line, quarantining lines that do not fit.

A data line is split on commas outside double quotes; a quoted field loses
its quotes and a doubled quote inside it becomes one.  Line 1 of each file
is the header and is skipped, as are empty lines.  Every other line either
becomes one typed row or goes to quarantine with its raw text and reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.schema import RAW_COLUMNS
from tillpoint.sources.text_fields import problem_reason, split_on_problems, type_text_fields

# One CSV field after its comma: text up to the next comma outside double quotes.  Lines
# get a leading comma, so every field has one and no match is empty.  Nothing is tried
# twice, so fields may have any length.
CSV_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# A field that is one quoted run, with "" for a quote inside.
QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"\z'


@dataclass
class LoadResult:
    rows: DataFrame
    quarantine: DataFrame


def unquote(field):
    """A field wrapped in double quotes loses them, and ``""`` inside becomes ``"``."""
    inside = F.regexp_replace(F.regexp_extract(field, QUOTED_FIELD, 1), '""', '"')
    return F.when(field.rlike(QUOTED_FIELD), inside).otherwise(field)


def load_sales_csv(lines: DataFrame) -> LoadResult:
    """Type the data lines of ``lines`` (``file_name, line_no, line``) into the raw schema."""
    data = lines.filter((F.col("line_no") != 1) & (F.col("line") != ""))
    split = data.withColumn("_fields", F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(CSV_FIELD), 1))
    # Pull each field out once, then unquote it, so the tokenizer runs once per line.
    pulled = split.withColumns(
        {**{f"_r{i}": F.get(F.col("_fields"), i) for i in range(len(RAW_COLUMNS))}, "_field_count": F.size("_fields")}
    )
    fielded = pulled.withColumns({name: unquote(F.col(f"_r{i}")) for i, name in enumerate(RAW_COLUMNS)})
    typed = type_text_fields(fielded, require_id=False)
    problems = F.when(
        F.col("_field_count") != len(RAW_COLUMNS),
        F.array(F.concat(F.lit("expected 19 fields, found "), F.col("_field_count").cast("string"))),
    ).otherwise(F.col("_problems"))
    good, bad = split_on_problems(typed.withColumn("_problems", problems))
    good = good.select("file_name", "line_no", *RAW_COLUMNS)
    bad = bad.select(
        "file_name", "line_no", "line", problem_reason(F.col("_problems")).alias("reason")
    )
    return LoadResult(good, bad)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` as ``file_name, line_no, line``.

    A large file is split, so that many tasks read it.  Each part's lines have
    consecutive ids; how many lines the parts before it have is counted first, and
    gives the line numbers.  Lines end with a line feed, with or without a carriage return.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    part = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = text.select(*part, F.monotonically_increasing_id().alias("id"), "value")
    parts = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    return lines.join(parts, ["file", "start"]).select(
        F.element_at(F.split("file", "/"), -1).alias("file_name"),
        (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
