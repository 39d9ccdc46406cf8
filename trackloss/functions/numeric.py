"""Parsing of exported readings and the rounding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading is numeric when, after trimming spaces, it is an optional sign, digits with an
# optional decimal point (or a point and digits) and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_number_text(reading: Column) -> Column:
    """True when the text matches the numeric pattern and gives a finite double."""
    text = F.trim(reading)
    value = text.try_cast("double")
    return (text.rlike(NUMBER_PATTERN) & value.isNotNull()
            & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))))


def parse_reading(reading: Column) -> Column:
    """Numeric value of an exported reading; NULL for junk, decimal commas, units or overflow."""
    text = F.trim(reading)
    return F.when(is_number_text(reading), text.try_cast("double"))


def round2(x: Column) -> Column:
    """Half-to-even rounding of ``x * 100`` to an integer, divided by 100; -0.0 becomes 0.0."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def on_ten_minute_grid(ts: Column) -> Column:
    """True for timestamps whose minute is a multiple of 10 with zero (micro)seconds."""
    return (F.minute(ts) % 10 == 0) & (F.date_part(F.lit("SECOND"), ts) == 0)


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)
