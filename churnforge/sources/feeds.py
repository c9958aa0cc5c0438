"""Raw feed readers.

Feeds are parquet (one file or a folder of files) named after the feed.
They are read with the declared schema so that a column of another type
surfaces as an error instead of a silent inference.
"""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from churnforge import schemas
from churnforge.sources import files

_FOOTERS_AT_ONCE = 32


def feed_path(base: str, name: str) -> str:
    """Location of feed ``name`` under ``base`` (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw feed ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(schemas.FEEDS[name]).parquet(feed_path(base, name))


def stored_schemas(spark: SparkSession, base: str, name: str) -> list[StructType]:
    """The different schemas that the files of a feed are stored with, folder columns included.

    Only footers are read, one small task a file and ``_FOOTERS_AT_ONCE`` together.
    """
    path = feed_path(base, name)
    reader = {"basePath": path} if files.is_folder(spark, path) else {}
    stored = [unquote(file) for file in spark.read.parquet(path).inputFiles()]
    with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
        return list(dict.fromkeys(pool.map(lambda file: spark.read.options(**reader).parquet(file).schema, stored)))


#: How CSV extracts are written and read: quotes are doubled, blanks and line breaks stay, and only an unquoted empty field is null.
CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(rows: DataFrame, path: str) -> None:
    """Export a feed as CSV files with a header line each; times are UTC to the microsecond."""
    times = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}
    rows.write.options(**CSV_DIALECT, **times).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Land CSV files of the ``CSV_DIALECT`` under ``schema``; a value that doesn't fit its type fails the job.

    A file is read by one task, as its values may hold line breaks, so large
    extracts should come in many files.
    """
    # Fields are read as text and cast one by one, as the reader itself rounds decimals that are too long.
    text = StructType([StructField(field.name, StringType()) for field in schema])
    empty = uuid.uuid4().hex  # stands for a quoted empty field; no file that exists can hold it
    reader = spark.read.schema(text).options(**CSV_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False, emptyValue=empty)

    def typed(field: StructField) -> Column:
        value = F.when(F.col(field.name) == empty, "").otherwise(F.col(field.name))
        if field.dataType == StringType():
            return value.alias(field.name)
        fits = value.try_cast(field.dataType)
        if isinstance(field.dataType, DecimalType):
            fits = F.when(fits == value.try_cast(DecimalType(38, 18)), fits)
        wrong = F.raise_error(F.concat(F.lit(f"{field.name} is no {field.dataType.simpleString()}: "), value)).cast(field.dataType)
        return F.when(value.isNull() | fits.isNotNull(), fits).otherwise(wrong).alias(field.name)

    return reader.csv(path).select(*map(typed, schema))
