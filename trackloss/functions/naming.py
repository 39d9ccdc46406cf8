"""Sensor names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_code(rank: Column) -> Column:
    """Spreadsheet-style column letters for a 1-based rank: 1 -> A, 26 -> Z, 27 -> AA.

    Seven letters cover every 32-bit rank."""
    code, left = F.lit(""), rank.cast("long")
    for _ in range(7):
        code = F.concat(F.when(left > 0, F.char(F.lit(65) + (left - 1) % 26)).otherwise(""), code)
        left = F.floor((left - 1) / 26)
    return code


def sensor_name(kind: Column, gti_rank: Column) -> Column:
    """A, B, C... for tracker-plane sensors, GHI for horizontal irradiance, AC for AC power."""
    return (F.when(kind == "gti", letter_code(gti_rank))
            .when(kind == "ghi", F.lit("GHI"))
            .when(kind == "ca_power", F.lit("AC"))
            .otherwise(F.upper(kind)))
