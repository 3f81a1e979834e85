"""CSV staging: write tables as header CSV datasets and read them back with their types.

Writing quotes any field holding a comma, double quote, CR or LF and doubles
inner quotes; NULL is an empty unquoted field and an empty string is "".
White space, leading zeros and Unicode are kept (the writer's trimming is
off). Reading uses the table's declared schema, nothing inferred, and lets
quoted fields span lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Spark's CSV reader turns a quoted empty field into the same value as an
# unquoted one when both map to "", so quoted empties are read as this
# marker first and then turned into empty strings.
EMPTY_MARKER = "\x00empty\x00"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header CSV dataset at ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, infer: bool = False) -> DataFrame:
    """Read a header CSV dataset with an explicit schema (or inferred types on request)."""
    reader = spark.read.options(**READ_OPTIONS)
    if infer:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        df = reader.schema(schema).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])
