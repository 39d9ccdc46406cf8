"""Clear-sky GHI against an independent computation: the NOAA solar-position equations
(Meeus-based, with atmospheric refraction) and the Ineichen-Perez model in numpy."""

import datetime as dt
import math

import numpy as np
import pytest

from trackloss.operators import timeseries


def noaa_zenith(when_utc: dt.datetime, lat: float, lon: float) -> float:
    """Apparent solar zenith (degrees) by the NOAA solar calculator equations."""
    jd = (when_utc - dt.datetime(2000, 1, 1, 12)).total_seconds() / 86400.0 + 2451545.0
    t = (jd - 2451545.0) / 36525.0
    l0 = (280.46646 + t * (36000.76983 + t * 0.0003032)) % 360
    m = 357.52911 + t * (35999.05029 - 0.0001537 * t)
    e = 0.016708634 - t * (0.000042037 + 0.0000001267 * t)
    mr = math.radians(m)
    c = (math.sin(mr) * (1.914602 - t * (0.004817 + 0.000014 * t)) + math.sin(2 * mr) * (0.019993 - 0.000101 * t)
         + math.sin(3 * mr) * 0.000289)
    true_long = l0 + c
    omega = 125.04 - 1934.136 * t
    app_long = true_long - 0.00569 - 0.00478 * math.sin(math.radians(omega))
    eps0 = 23 + (26 + (21.448 - t * (46.815 + t * (0.00059 - t * 0.001813))) / 60) / 60
    eps = eps0 + 0.00256 * math.cos(math.radians(omega))
    decl = math.degrees(math.asin(math.sin(math.radians(eps)) * math.sin(math.radians(app_long))))
    y = math.tan(math.radians(eps / 2)) ** 2
    l0r = math.radians(l0)
    eot = 4 * math.degrees(y * math.sin(2 * l0r) - 2 * e * math.sin(mr) + 4 * e * y * math.sin(mr) * math.cos(2 * l0r)
                           - 0.5 * y * y * math.sin(4 * l0r) - 1.25 * e * e * math.sin(2 * mr))
    minutes = when_utc.hour * 60 + when_utc.minute + when_utc.second / 60
    tst = (minutes + eot + 4 * lon) % 1440
    ha = tst / 4 - 180 if tst / 4 >= 0 else tst / 4 + 180
    cz = (math.sin(math.radians(lat)) * math.sin(math.radians(decl))
          + math.cos(math.radians(lat)) * math.cos(math.radians(decl)) * math.cos(math.radians(ha)))
    zen = math.degrees(math.acos(max(-1.0, min(1.0, cz))))
    elev = 90 - zen
    if elev > 85:
        refr = 0
    elif elev > 5:
        te = math.tan(math.radians(elev))
        refr = 58.1 / te - 0.07 / te ** 3 + 0.000086 / te ** 5
    elif elev > -0.575:
        refr = 1735 + elev * (-518.2 + elev * (103.4 + elev * (-12.79 + elev * 0.711)))
    else:
        refr = -20.772 / math.tan(math.radians(elev))
    return zen - refr / 3600, zen


def ineichen(app_zenith: float, doy: int, altitude: float, tl: float = 3.0) -> float:
    cz = max(math.cos(math.radians(app_zenith)), 0.0)
    if cz <= 0:
        return 0.0
    am = 1.0 / (math.cos(math.radians(app_zenith)) + 0.50572 * (96.07995 - app_zenith) ** -1.6364)
    am_abs = am * (1 - 2.25577e-5 * altitude) ** 5.25588
    b = 2 * math.pi * (doy - 1) / 365
    i0 = 1366.1 * (1.00011 + 0.034221 * math.cos(b) + 0.00128 * math.sin(b) + 0.000719 * math.cos(2 * b)
                   + 0.000077 * math.sin(2 * b))
    fh1, fh2 = math.exp(-altitude / 8000), math.exp(-altitude / 1250)
    cg1, cg2 = 5.09e-5 * altitude + 0.868, 3.92e-5 * altitude + 0.0387
    return cg1 * i0 * cz * max(math.exp(-cg2 * am_abs * (fh1 + fh2 * (tl - 1))), 0.0)


@pytest.mark.parametrize("lat,lon,alt,tz,offset,day", [
    (-21.1, -35.4, 873.0, "America/Sao_Paulo", 3, dt.date(2024, 1, 15)),
    (-5.8, -44.1, 0.0, "America/Fortaleza", 3, dt.date(2024, 6, 21)),
    (-16.8, -47.9, 620.0, "America/Bahia", 3, dt.date(2024, 9, 30)),
    (-8.1, -47.5, 295.0, "America/Campo_Grande", 4, dt.date(2024, 12, 2)),
])
def test_clearsky_within_tolerance(spark, lat, lon, alt, tz, offset, day):
    grid = spark.createDataFrame(
        [(1, day, dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=10 * k)) for k in range(144)],
        "plant_id long, day date, ts timestamp_ntz")
    sites = spark.createDataFrame([(1, lat, lon, alt, tz)], "plant_id long, latitude double, longitude double, altitude double, tz string")
    rows = timeseries.solar_position(timeseries.localize_time(grid, sites), sites).orderBy("ts").collect()
    for r in rows:
        utc = r.ts + dt.timedelta(hours=offset)
        app, geo = noaa_zenith(utc, lat, lon)
        want = ineichen(app, utc.timetuple().tm_yday, alt)
        if geo > 90:
            assert r.clearsky_ghi == 0.0
        assert abs(r.clearsky_ghi - want) <= max(0.05 * want, 15.0), (r.ts, r.clearsky_ghi, want)
    assert np.all(np.array([r.clearsky_ghi for r in rows]) >= 0)
