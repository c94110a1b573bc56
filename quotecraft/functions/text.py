"""Text helpers: report number formatting and request-path parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def plain_number_text(x: Column) -> Column:
    """Shortest decimal text that reads back as the same double, without exponent.

    Keeps at least one digit after the point: 1.0 gives ``1.0``, 101000 gives
    ``101000.0`` and 1e8 gives ``100000000.0``. Spark's double-to-string cast
    already picks the shortest digits, but writes them in exponent form below
    1e-3 and from 1e7 up; those digits are then re-read as a decimal,
    which prints positionally, and trailing zeros are trimmed.
    """
    d = x.cast("double")
    shortest = d.cast("string")
    # Large values need integer digits, tiny ones fraction digits: up to 17
    # significant digits fit either way for magnitudes 1e-21 to 1e28.
    positional = F.when(F.abs(d) >= 1, shortest.try_cast(DecimalType(38, 10)).cast("string")).otherwise(
        shortest.try_cast(DecimalType(38, 37)).cast("string"))
    trimmed = F.regexp_replace(positional, r"0+$", "")
    fixed = F.when(F.endswith(trimmed, F.lit(".")), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    in_plain_range = (F.abs(d) >= 1e-3) & (F.abs(d) < 1e7)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
             .when(in_plain_range | (d == 0) | F.isnan(d) | positional.isNull(), shortest)
             .otherwise(fixed))


def query_param(path: Column, name: str) -> Column:
    """Value of query parameter ``name`` in a request path, as written; null when absent."""
    pattern = rf"[?&]{name}=([^&#]*)"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def unhash_color(color: Column) -> Column:
    """A ``#RRGGBB`` colour without its ``#``."""
    return F.regexp_replace(color, "#", "")
