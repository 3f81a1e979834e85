"""JSON text in and out of columns: serialize records, parse them back with a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_json_text(*columns: str) -> Column:
    """A JSON object of the named columns; NULL fields are written as null, not dropped."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def parse_records(df: DataFrame, body: str, schema: str, keep=()) -> DataFrame:
    """Parse a column of JSON objects with ``schema``; any body that is not valid JSON fails the job.

    Fields the schema does not name are ignored; decimals are read exactly at
    the schema's scale. ``keep`` names columns carried beside the parsed fields.
    """
    parsed = F.from_json(F.col(body), schema, {"mode": "FAILFAST"})
    valid = F.when(parsed.isNull() & F.col(body).isNotNull(),
                   F.raise_error(F.concat(F.lit("body is not a JSON object: "),
                                          F.substring(F.col(body), 1, 80))))
    return df.select(*keep, F.coalesce(valid, parsed).alias("_r")).select(*keep, "_r.*")
