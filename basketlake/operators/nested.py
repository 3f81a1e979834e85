"""Nested data: envelopes, struct flattening, list explosion and stub rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unwrap_envelope(envelopes: DataFrame, array_column: str,
                    carry: Sequence[str] = ("page",)) -> DataFrame:
    """One row per element of each envelope's record array, in document order.

    ``pos`` is the element's position in the array, from 0. An empty or NULL
    array gives no row; repeated elements give repeated rows.
    """
    exploded = envelopes.select(*carry, F.posexplode(array_column).alias("pos", "_record"))
    return exploded.select(*carry, "pos", "_record.*")


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Flatten nested structs into top-level columns named ``parent<sep>child``.

    Lists stay whole. One projection, so it stays inside whole-stage codegen.
    """
    def walk(schema: StructType, prefix: list[str]) -> list[Column]:
        out = []
        for field in schema.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, StructType):
                out.extend(walk(field.dataType, path))
            else:
                ref = F.col(".".join(f"`{p}`" for p in path))
                out.append(ref.alias(sep.join(path)))
        return out
    return df.select(*walk(df.schema, []))


def explode_lines(parents: DataFrame, array_column: str, carry: Sequence[str],
                  position: str = "line_pos", element: str = "line") -> DataFrame:
    """One row per element of a list column, carrying the parent's columns.

    An empty or NULL list gives no row (not the outer form).
    """
    return parents.select(*carry, F.posexplode(array_column).alias(position, element))


def stub_rows(keys: DataFrame, key: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Dimension rows with only the key set and every attribute NULL of its type."""
    return keys.select(F.col(key), *[F.lit(None).cast(t).alias(c) for c, t in columns])
