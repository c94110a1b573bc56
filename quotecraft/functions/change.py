"""Percent changes and the trend colours that go with them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Font and background colours of a rising, falling and flat (or unknown) change.
UP_COLORS = ("#188038", "#E6F4EA")
DOWN_COLORS = ("#D93025", "#FCE8E6")
FLAT_COLORS = ("#5F6368", "#F1F3F4")


def pct_change(new: Column, base: Column, precision: int = 5, on_error: str = "raise") -> Column:
    """``(new - base) / base * 100`` in doubles, rounded to two decimals.

    The double is first cut to 15 significant digits and then rounded half
    away from zero, so 4000 to 4009 gives 0.23 although the double is
    0.22499999999999998. With ``on_error="raise"`` a zero base or a result
    that does not fit ``decimal(precision, 2)`` fails the job (ANSI mode);
    with ``on_error="null"`` it gives null, so one bad series cannot stop
    the others.
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    target = DecimalType(precision, 2)
    if on_error == "raise":
        ratio = (new - base) / base * F.lit(100.0)
    else:
        ratio = F.try_divide(new - base, F.when(base != 0, base)) * F.lit(100.0)
    text = F.format_string("%.15g", ratio)
    cast = text.cast(target) if on_error == "raise" else text.try_cast(target)
    return F.when(ratio.isNull() | F.isnan(ratio), F.lit(None).cast(target)).otherwise(cast)


def _pick(change: Column, up: str, down: str, flat: str) -> Column:
    return F.when(change > 0, F.lit(up)).when(change < 0, F.lit(down)).otherwise(F.lit(flat))


def font_color(change: Column) -> Column:
    """Font colour by the sign of a rounded change; zero and null are flat."""
    return _pick(change, UP_COLORS[0], DOWN_COLORS[0], FLAT_COLORS[0])


def bg_color(change: Column) -> Column:
    """Background colour by the sign of a rounded change; zero and null are flat."""
    return _pick(change, UP_COLORS[1], DOWN_COLORS[1], FLAT_COLORS[1])


def trend_colors(change: Column, prefix: str) -> list[Column]:
    """``<prefix>_font_color`` and ``<prefix>_bg_color`` columns for a change."""
    return [font_color(change).alias(f"{prefix}_font_color"), bg_color(change).alias(f"{prefix}_bg_color")]
