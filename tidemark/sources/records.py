"""Readers of CSV files whose records are told apart by position: scored comments and price series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources import tables
from tidemark.sources.files import CSV_READ_OPTIONS

# A file's records are numbered in the lower bits of a record's id, the files in the upper ones.
RECORD_BITS = 33
WHOLE_RECORD = "_record"
PRICE_FIELDS = ["row_idx", "date_label", "price_text", "event"]


def read_records(spark: SparkSession, path: str, fields: list[str], header: bool) -> DataFrame:
    """The text ``fields`` of each record under ``path``, with its ``file`` and its ``place`` in that.

    Records may span lines.  Those with fewer or more fields than named also
    come whole, in column WHOLE_RECORD.  Empty fields without quotes are null.
    """
    schema = ", ".join(f"`{name}` string" for name in [*fields, WHOLE_RECORD])
    options = CSV_READ_OPTIONS | {"header": str(header).lower(), "nullValue": "", "recursiveFileLookup": "true"}
    rows = spark.read.schema(schema).options(**options, columnNameOfCorruptRecord=WHOLE_RECORD).csv(path)
    # A file is read by one task from the top.
    place = F.monotonically_increasing_id().bitwiseAND((1 << RECORD_BITS) - 1)
    return rows.select(*fields, WHOLE_RECORD, F.col("_metadata.file_path").alias("file"), place.alias("place"))


def field_count(fields: list[str]) -> Column:
    """How many fields a record had: up to the last one with text, and one for each comma after that."""
    filled = F.coalesce(*[F.when(F.col(name).isNotNull(), n) for n, name in reversed(list(enumerate(fields, 1)))], F.lit(1))
    record = F.rtrim(F.col(WHOLE_RECORD), F.lit("\r\n"))
    commas = F.length(record) - F.length(F.rtrim(record, F.lit(",")))
    return F.when(F.col(WHOLE_RECORD).isNull(), len(fields)).otherwise(filled + commas)


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scored comment records of the CSV files under ``path``, as the classify job reads them.

    Records have seven, eight or nine fields, taken by position; a field that a
    record lacks is null.  An empty body is null too, and any other
    empty field is empty text.  Each file's first line is skipped.  ``record_id``
    follows the order of the files' names and of the records in them.
    """
    fields = [name for name in tables.SCORED_COMMENTS.names if name != "record_id"]
    rows = read_records(spark, path, fields, header=True).withColumn("fields", field_count(fields))
    names = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.col("_metadata.file_path").alias("file"))
    number = F.row_number().over(Window.orderBy("file")).cast("long")
    rows = rows.join(names.withColumn("number", number), "file")
    record_id = F.shiftleft("number", RECORD_BITS) + F.col("place")
    texts = [F.when(F.col("fields") >= n, F.coalesce(name, F.lit(""))).alias(name) for n, name in enumerate(fields, 1)]
    return rows.select(record_id.alias("record_id"), "body", *texts[1:])


def read_price_csv(spark: SparkSession, prices: str, descriptors: str, file_id: str = r"(\d+)[^/0-9]*$") -> DataFrame:
    """The price files under ``prices`` with the symbol and range that the files under ``descriptors`` name.

    Both kinds of files carry a number in their path, which the pattern
    ``file_id`` finds; equal numbers belong together.  Prices start with a header
    line, after which ``line_no`` counts the records from 1.  Repeated headers stay,
    so that files written twice can be told.  A descriptor is one line without a
    header.  Without one, symbol and range are null.
    """
    number = F.regexp_extract("file", file_id, 1).cast("long").alias("file_id")
    rows = read_records(spark, prices, PRICE_FIELDS, header=True)
    line = F.row_number().over(Window.partitionBy("file").orderBy("place")).cast("long")
    texts = [F.coalesce(name, F.lit("")).alias(name) for name in PRICE_FIELDS[1:]]
    rows = rows.select(number, line.alias("line_no"), F.col("row_idx").try_cast("long").alias("row_idx"), *texts)
    named = read_records(spark, descriptors, ["symbol", "range"], header=False)
    named = named.groupBy(number).agg(*[F.min_by(F.coalesce(c, F.lit("")), "place").alias(c) for c in ("symbol", "range")])
    return rows.join(named, "file_id", "left")
