"""Strict integer typing of id columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

WHOLE_NUMBER = r"^\s*[+-]?\d+\s*$"


def strict_long(c: Column, dtype, name: str) -> Column:
    """Cast a column to bigint, failing the query on any non-whole value.

    Text such as ``x`` or ``12.0`` raises instead of silently becoming null or
    being truncated; null stays null.  Integral input is widened as is.
    """
    if isinstance(dtype, IntegralType):
        return c.cast("long")
    if isinstance(dtype, StringType):
        as_long = F.when(c.rlike(WHOLE_NUMBER), F.trim(c).try_cast("long"))
        return F.when(c.isNull(), F.lit(None).cast("long")).otherwise(
            F.coalesce(
                as_long,
                F.raise_error(
                    F.concat(F.lit(f"{name} is not a whole number: '"), c, F.lit("'"))
                ).cast("long"),
            )
        )
    raise TypeError(f"{name}: cannot type {dtype.simpleString()} as a 64-bit id")
