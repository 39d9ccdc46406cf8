"""Screening, classification, statuses and reference irradiance against a direct pandas
implementation of the same rules, on two plants of the small tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trackloss.plans.fleet import Fleet

PLANTS = 4


def _pdf(df, plants):
    return df.where(F.col("plant_id").isin(plants)).toPandas()


def brute_split(sm, lim, lm):
    sm = sm[sm.kind.isin(["gti", "ghi"])].copy()
    sm["day"] = sm.ts.dt.date
    j = sm.merge(lim, on=["plant_id", "day"]).merge(lm, on=["plant_id", "day"])
    noon = pd.to_datetime(j.day) + pd.Timedelta(hours=12)
    j["half"] = np.where((j.ts >= j.start_ts) & (j.ts <= noon), "morning",
                         np.where((j.ts > noon) & (j.ts <= j.end_ts), "afternoon", None))
    j = j[j.half.notna()].copy()
    j["sun_up"] = (j.ts >= j.sunrise) & (j.ts <= j.sunset)
    return j[["plant_id", "day", "half", "kind", "sensor", "ts", "sun_up", "value"]]


def brute_flags(split):
    out = {}
    for key, g in split.groupby(["plant_id", "day", "half", "kind", "sensor"]):
        g = g.sort_values("ts")
        up = g[g.sun_up]
        gap = bool(up.value.isna().any())
        v = up.value.to_numpy()
        flat = False
        for i in range(len(v) - 6):
            w = v[i:i + 7]
            if not np.isnan(w).any() and w.max() - w.min() <= 1e-9 * np.abs(w).max():
                flat = True
                break
        ok = g[g.value.notna()]
        t = (ok.ts.dt.hour * 60 + ok.ts.dt.minute).to_numpy(float)
        wv = ok.value.to_numpy(float)
        sw = wv.sum()
        spread = False
        if sw != 0:
            mu = (wv * t).sum() / sw
            var = (wv * (t - mu) ** 2).sum() / sw
            spread = bool(var >= 0 and math.sqrt(var) > 130)
        out[key] = (gap, flat, spread)
    return out


def brute_status(split, flags):
    gkeys = ["plant_id", "day", "half", "kind", "sensor"]
    survivors = {k for k, (a, b, c) in flags.items() if not (a or b or c)}
    s = split.copy()
    s["key"] = list(zip(*[s[c] for c in gkeys]))
    surv = s[s.key.isin(survivors)]
    passed = set(k for k in survivors if k[3] == "ghi")
    gti = surv[surv.kind == "gti"]
    for hk, g in gti.groupby(["plant_id", "day", "half"]):
        peer = g.groupby("ts").value.mean()
        for k, gs in g.groupby("key"):
            p = gs.ts.map(peer)
            if gs.value.isna().any() or p.isna().any() or not (gs.value.sum() - p.sum() < -5000):
                passed.add(k)
    status = {}
    scr = s[s.key.isin(passed)]
    for hk, h in scr.groupby(["plant_id", "day", "half"]):
        g = h[h.kind == "gti"]
        ghi = h[h.kind == "ghi"]
        if g.empty:
            continue
        if ghi.empty:
            m = g.groupby("sensor").value.mean()
            big = m.max()
            for sensor, mv in m.items():
                r = mv / big if big and not np.isnan(big) and big != 0 else np.nan
                status[hk + ("gti", sensor)] = "available" if (not np.isnan(r) and r > 0.8) else "stow"
            continue
        gh = ghi.set_index("ts").value
        j = g.assign(ghi=g.ts.map(gh))
        near = {}
        for sensor, x in j.groupby("sensor"):
            near[sensor] = np.nansum(np.abs(x.value - x.ghi)) < 0.25 * np.nansum(x.ghi)
        all_near = all(near.values())
        j["in_mid"] = j.sensor.map(lambda z: all_near or not near[z])
        top = j.groupby("ts").value.max()
        mid = j[j.in_mid].groupby("ts").value.mean()
        j["top"] = j.ts.map(top)
        j["mid"] = j.ts.map(mid)
        for sensor, x in j.groupby("sensor"):
            e1 = np.nansum((x.value - x.ghi) ** 2)
            e2 = np.nansum((x.value - x.top) ** 2)
            e3 = np.nansum((x.value - x.mid) ** 2)
            tracks = (e1 - e3) ** 2 < (e2 - e3) ** 2 or e1 > e2
            flat = (np.nansum(np.abs(x.value - x.ghi)) < 0.025 * np.nansum(x.ghi)
                    and np.nansum(np.abs(x.value - x.mid)) < 0.025 * np.nansum(x.mid))
            status[hk + ("gti", sensor)] = "available" if tracks and not flat else "stow"
    final = {}
    for k in s.key.unique():
        if k not in passed:
            final[k] = "unavailable"
        elif k[3] == "ghi":
            final[k] = "available"
        else:
            final[k] = status.get(k, "unavailable")
    return final


@pytest.fixture(scope="module")
def fleet_frames(spark, small_dir):
    f = Fleet(spark, small_dir)
    plants = [r.plant_id for r in f.channels.where("kind = 'gti'").select("plant_id").distinct()
              .orderBy("plant_id").limit(PLANTS).collect()]
    frames = {name: _pdf(getattr(f, name), plants) for name in ("smoothed", "masked", "limits", "landmarks", "status")}
    frames["reference"] = _pdf(f.reference, plants)
    return frames


def test_statuses_match_direct_rules(fleet_frames):
    fr = fleet_frames
    split = brute_split(fr["smoothed"], fr["limits"], fr["landmarks"])
    want = brute_status(split, brute_flags(split))
    got = {(r.plant_id, r.day, r.half, r.kind, r.sensor): r.status for r in fr["status"].itertuples()}
    assert set(got) == set(want)
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff, diff[:5]
    assert {"available", "unavailable"} <= set(got.values())


def test_reference_is_median_of_available(fleet_frames):
    fr = fleet_frames
    st = fr["status"]
    rows = []
    for variant, series in (("original", fr["masked"]), ("avg", fr["smoothed"])):
        g = series[series.kind == "gti"].copy()
        g["day"] = g.ts.dt.date
        pm = st[st.half == "afternoon"][["plant_id", "day", "kind", "sensor", "period_ts"]]
        for (plant, day, sensor), x in g.groupby(["plant_id", "day", "sensor"]):
            sd = st[(st.plant_id == plant) & (st.day == day) & (st.sensor == sensor) & (st.kind == "gti")]
            if sd.empty:
                continue
            am = sd[sd.half == "morning"]
            af = sd[sd.half == "afternoon"]
            split_at = af.period_ts.iloc[0] if not af.empty else None
            for r in x.itertuples():
                if split_at is None or r.ts < split_at:
                    ok = (not am.empty and am.status.iloc[0] == "available")
                else:
                    ok = af.status.iloc[0] == "available"
                if ok and not pd.isna(r.value):
                    rows.append((plant, variant, r.ts, r.value))
    want = pd.DataFrame(rows, columns=["plant_id", "variant", "ts", "v"]).groupby(["plant_id", "variant", "ts"]).v.median()
    got = fr["reference"].set_index(["plant_id", "variant", "ts"]).reference_gti
    assert set(got.index) == set(want.index)
    np.testing.assert_allclose(got.loc[want.index].to_numpy(), want.to_numpy(), rtol=1e-9, atol=1e-9)


def test_csi_eligibility_and_losses_match_direct_rules(spark, small_dir):
    f = Fleet(spark, small_dir)
    cs = f.clearsky.toPandas()
    sm = f.smoothed.where("kind = 'ghi'").toPandas()
    st = f.status.toPandas()
    cs["day"] = cs.ts.dt.date
    j = cs.merge(sm[["plant_id", "ts", "value"]], on=["plant_id", "ts"], how="left")
    want_csi = {}
    ghi_st = st[st.kind == "ghi"]
    for (plant, day), g in j.groupby(["plant_id", "day"]):
        sunny = g[g.clearsky_ghi > 0]
        z = sunny.clearsky_ghi.sum()
        s = sunny.value.sum()
        halves = set(ghi_st[(ghi_st.plant_id == plant) & (ghi_st.day == day) & (ghi_st.status == "available")].half)
        csi = None
        if halves >= {"morning", "afternoon"} and z > 0:
            csi = min(float(np.rint(s / z * 100) / 100) + 0.0, 1.0)
        want_csi[(plant, day)] = csi
    got_csi = {(r.plant_id, r.day): r.csi for r in f.csi.collect()}
    assert set(got_csi) == set(want_csi)
    assert all((got_csi[k] is None and v is None) or got_csi[k] == v for k, v in want_csi.items())
    gti_av = st[(st.kind == "gti") & (st.status == "available")]
    both = {k for k, g in gti_av.groupby(["plant_id", "day"]) if set(g.half) >= {"morning", "afternoon"}}
    want_el = {k: v for k, v in want_csi.items() if v is not None and k in both}
    got_el = {(r.plant_id, r.day): r.csi for r in f.eligible.collect()}
    assert got_el == want_el
    exp = f.expected.where("variant = 'avg'").toPandas()
    stuck = f.stuck.toPandas()
    exp["day"] = exp.ts.dt.date
    stuck["day"] = stuck.ts.dt.date
    e = exp.groupby(["plant_id", "day"]).pac.sum()
    ea = stuck.groupby(["plant_id", "day", "angle"]).pac.sum()
    got = {(r.plant_id, r.day, r.angle): r.loss_pct for r in f.loss_table.collect()}
    want = {}
    for (plant, day, angle), v in ea.items():
        if (plant, day) not in want_el:
            continue
        ev = e.get((plant, day))
        want[(plant, day, angle)] = None if not ev else float(np.rint((ev - v) / ev * 100 * 100) / 100) + 0.0
    assert set(got) == set(want) and len(got) > 0
    assert all((got[k] is None and w is None) or abs(got[k] - w) <= 0.011 for k, w in want.items())
