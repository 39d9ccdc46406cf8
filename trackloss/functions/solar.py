"""Solar geometry, clear-sky irradiance and PV power as Spark column expressions.

Published closed forms stand in for a per-row solar library, so the whole fleet is computed
inside whole-stage code generation:

* solar position: Spencer (1971) declination, equation of time and extraterrestrial irradiance;
* relative air mass: Kasten and Young (1989); pressure from altitude (standard atmosphere);
* clear-sky GHI: Ineichen and Perez (2002) with a constant Linke turbidity;
* diffuse split: Erbs, Klein and Duffie (1982);
* plane-of-array irradiance on a horizontal north-south axis at a rotation angle (positive
  faces west): isotropic sky (Liu and Jordan 1963) plus ground reflection;
* module temperature: Faiman (2008); AC power: PVWatts-style linear temperature derating
  with an efficiency and an AC cap (Dobos 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEG = math.pi / 180.0


@dataclass(frozen=True)
class PvParameters:
    """Plant-independent constants of the power model."""

    linke_turbidity: float = 3.0
    albedo: float = 0.25
    gamma_per_c: float = -0.0037   # power temperature coefficient, 1/°C
    efficiency: float = 0.96       # DC to AC
    faiman_u0: float = 25.0
    faiman_u1: float = 6.84


DEFAULT_PV = PvParameters()


def _day_angle(ts_utc: Column) -> Column:
    hours = F.hour(ts_utc) + F.minute(ts_utc) / 60.0
    return F.lit(2.0 * math.pi / 365.0) * (F.dayofyear(ts_utc) - 1 + (hours - 12.0) / 24.0)


def solar_geometry(ts_utc: Column, latitude: Column, longitude: Column) -> dict[str, Column]:
    """Columns describing the sun at an instant: cos of zenith, zenith (deg), the sun's
    east-west direction component (positive west) and the extraterrestrial irradiance."""
    g = _day_angle(ts_utc)
    decl = (0.006918 - 0.399912 * F.cos(g) + 0.070257 * F.sin(g) - 0.006758 * F.cos(2 * g)
            + 0.000907 * F.sin(2 * g) - 0.002697 * F.cos(3 * g) + 0.00148 * F.sin(3 * g))
    eot_min = 229.18 * (0.0000075 + 0.001868 * F.cos(g) - 0.032077 * F.sin(g)
                        - 0.014615 * F.cos(2 * g) - 0.040849 * F.sin(2 * g))
    i0 = 1366.1 * (1.00011 + 0.034221 * F.cos(g) + 0.00128 * F.sin(g)
                   + 0.000719 * F.cos(2 * g) + 0.000077 * F.sin(2 * g))
    utc_minutes = F.hour(ts_utc) * 60 + F.minute(ts_utc) + F.second(ts_utc) / 60.0
    hour_angle = ((utc_minutes + 4.0 * longitude + eot_min) / 4.0 - 180.0) * DEG
    lat = latitude * DEG
    cos_z = F.sin(lat) * F.sin(decl) + F.cos(lat) * F.cos(decl) * F.cos(hour_angle)
    # least() and greatest() skip nulls, so an unknown place would pass for the sun overhead.
    known = latitude.isNotNull() & longitude.isNotNull() & ts_utc.isNotNull()
    cos_z = F.when(known, F.greatest(F.least(cos_z, F.lit(1.0)), F.lit(-1.0)))
    return {
        "cos_zenith": cos_z,
        "zenith_deg": F.degrees(F.acos(cos_z)),
        "sun_west": F.cos(decl) * F.sin(hour_angle),
        "extra_irradiance": i0,
    }


def clearsky_ghi(cos_zenith: Column, zenith_deg: Column, extra_irradiance: Column,
                 altitude: Column, turbidity: float = DEFAULT_PV.linke_turbidity) -> Column:
    """Ineichen-Perez cloudless GHI in W/m²; 0 while the sun's centre is below the horizon."""
    h = F.coalesce(altitude, F.lit(0.0))
    rel_airmass = 1.0 / (cos_zenith + 0.50572 * F.pow(F.greatest(96.07995 - zenith_deg, F.lit(1e-6)),
                                                      F.lit(-1.6364)))
    pressure_ratio = F.pow(1.0 - 2.25577e-5 * h, F.lit(5.25588))
    abs_airmass = rel_airmass * pressure_ratio
    fh1 = F.exp(-h / 8000.0)
    fh2 = F.exp(-h / 1250.0)
    cg1 = 5.09e-5 * h + 0.868
    cg2 = 3.92e-5 * h + 0.0387
    ghi = cg1 * extra_irradiance * cos_zenith * F.exp(-cg2 * abs_airmass * (fh1 + fh2 * (turbidity - 1.0)))
    return F.when(cos_zenith > 0, F.greatest(ghi, F.lit(0.0))).otherwise(F.lit(0.0))


def erbs_diffuse_fraction(ghi: Column, cos_zenith: Column, extra_irradiance: Column) -> Column:
    kt = ghi / (extra_irradiance * F.greatest(cos_zenith, F.lit(0.065)))
    kt = F.least(F.greatest(kt, F.lit(0.0)), F.lit(1.0))
    mid = 0.9511 - 0.1604 * kt + 4.388 * kt ** 2 - 16.638 * kt ** 3 + 12.336 * kt ** 4
    return (F.when(kt <= 0.22, 1.0 - 0.09 * kt)
            .when(kt <= 0.8, mid)
            .otherwise(F.lit(0.165)))


def beam_and_diffuse(ghi: Column, cos_zenith: Column, zenith_deg: Column, extra_irradiance: Column) -> tuple[Column, Column]:
    """Direct normal and diffuse horizontal irradiance that make up ``ghi`` (0 or more)."""
    beam_ok = (zenith_deg <= 87.0) & (cos_zenith > 0)
    dhi = F.when(beam_ok, ghi * erbs_diffuse_fraction(ghi, cos_zenith, extra_irradiance)).otherwise(ghi)
    return F.when(beam_ok, (ghi - dhi) / cos_zenith).otherwise(F.lit(0.0)), dhi


def plane_irradiance(ghi: Column, dni: Column, dhi: Column, theta: Column, cos_zenith: Column, sun_west: Column,
                     albedo: float = DEFAULT_PV.albedo) -> Column:
    """Irradiance on a tracker row at the rotation ``theta`` (radians, positive faces west)."""
    cos_aoi = F.cos(theta) * cos_zenith + F.sin(theta) * sun_west
    return (dni * F.greatest(cos_aoi, F.lit(0.0)) + dhi * (1.0 + F.cos(theta)) / 2.0
            + ghi * albedo * (1.0 - F.cos(theta)) / 2.0)


def stuck_plane_irradiance(ghi: Column, angle_deg: Column, cos_zenith: Column, zenith_deg: Column,
                           sun_west: Column, extra_irradiance: Column,
                           albedo: float = DEFAULT_PV.albedo) -> Column:
    """Irradiance on a tracker row held at ``angle_deg`` (positive faces west), from GHI."""
    g = F.greatest(ghi, F.lit(0.0))
    dni, dhi = beam_and_diffuse(g, cos_zenith, zenith_deg, extra_irradiance)
    return plane_irradiance(g, dni, dhi, angle_deg * DEG, cos_zenith, sun_west, albedo)


def ac_power_kw(plane_irradiance: Column, amb_temp: Column, wind_speed: Column,
                n_strings: Column, string_kw: Column, ac_cap_kw: Column,
                pv: PvParameters = DEFAULT_PV) -> Column:
    """AC power of a block of strings; NULL when irradiance or weather is missing."""
    # greatest() skips nulls, so a missing input would pass for 0.
    poa = F.when(plane_irradiance.isNotNull(), F.greatest(plane_irradiance, F.lit(0.0)))
    wind = F.when(wind_speed.isNotNull(), F.greatest(wind_speed, F.lit(0.0)))
    cell_temp = amb_temp + poa / (pv.faiman_u0 + pv.faiman_u1 * wind)
    dc = n_strings * string_kw * poa / 1000.0 * (1.0 + pv.gamma_per_c * (cell_temp - 25.0))
    ac = F.when(dc.isNotNull(), F.greatest(pv.efficiency * dc, F.lit(0.0)))
    return F.when(ac_cap_kw.isNull() | ac.isNull(), ac).otherwise(F.least(ac, ac_cap_kw))
