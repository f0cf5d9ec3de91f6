"""Headed CSV export and import that round-trips text exactly.

Spark's CSV writer trims leading and trailing blanks by default and writes
an inner quote with a backslash; both would change product names. The
options here keep blanks, double inner quotes, write NULL as an empty
unquoted field and an empty string as ``""``, so reading back with the same
options and the table's schema gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from trolley.sources.tables import write_attempt

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Spark's reader would turn a quoted empty field into NULL as well, since it
# compares both with the NULL marker; quoted empties are read as this mark
# first and turned back into empty strings.
EMPTY_MARK = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as headed CSV files into a new attempt folder; return its path."""
    return write_attempt(df, table_dir, fmt="csv", **CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with the declared schema."""
    reader = spark.read.schema(schema)
    for key, value in READ_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    cols = [F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema.fields]
    return df.select(*cols)
