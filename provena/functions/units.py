"""Units, clocks and bands for telemetry and sales quantities."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Firmware whose device clock runs fast, and by how many minutes.
FAST_FIRMWARE_MINUTES = {"2.1.4": 7 * 60}
# Telemetry vendors whose readings are Fahrenheit when no unit is stated; others are Celsius.
FAHRENHEIT_VENDORS = ("COLDEYE",)
# The cold-chain band in Celsius: strictly above HIGH or below LOW is an excursion.
BAND_LOW_C = 2.0
BAND_HIGH_C = 8.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def correct_clock(ts: str | Column, by: str | Column, offsets_minutes: Mapping[str, int] = FAST_FIRMWARE_MINUTES) -> Column:
    """Subtract a known clock offset per firmware (exact match); other or NULL firmware unchanged."""
    minutes = F.lit(0)
    for firmware, offset in offsets_minutes.items():
        minutes = F.when(_col(by) == F.lit(firmware), F.lit(offset)).otherwise(minutes)
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def resolve_unit(unit: str | Column, vendor: str | Column, fahrenheit_vendors=FAHRENHEIT_VENDORS) -> Column:
    """The stated unit, else 'F' for vendors that report Fahrenheit, else 'C'."""
    default = F.when(_col(vendor).isin(*fahrenheit_vendors), F.lit("F")).otherwise(F.lit("C"))
    return F.coalesce(_col(unit), default)


def to_celsius(value: str | Column, unit: str | Column) -> Column:
    """``(v - 32) * 5 / 9`` for Fahrenheit, else ``v``; NULL and NaN give NULL; no rounding."""
    v = F.when(F.isnan(_col(value)), F.lit(None).cast("double")).otherwise(_col(value).cast("double"))
    return F.when(_col(unit) == F.lit("F"), (v - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)).otherwise(v)


def above_band(c: str | Column, high: float = BAND_HIGH_C) -> Column:
    """Strictly above the band; NULL for a NULL reading."""
    return _col(c) > F.lit(high)


def below_band(c: str | Column, low: float = BAND_LOW_C) -> Column:
    """Strictly below the band; NULL for a NULL reading."""
    return _col(c) < F.lit(low)


def to_eaches(qty: str | Column, uom: str | Column, pack: str | Column, case_code: str = "CS") -> Column:
    """``qty * pack`` for case lines (NULL without a pack size), else ``qty``; NULL unit is eaches."""
    q = _col(qty).cast("bigint")
    return F.when(_col(uom) == F.lit(case_code), q * _col(pack).cast("bigint")).otherwise(q)
