"""Rules of alignment, landmarks and display reports, each on a few made-up rows."""

import datetime as dt

from trackloss.operators import modelling, power, reports, timeseries

at = lambda hour, minute=0, day=3: dt.datetime(2024, 6, day, hour, minute)


def test_alignment_keeps_slots_that_any_series_has(spark):
    reference = spark.createDataFrame([(1, "avg", at(10), 500.0), (1, "original", at(11), 9.0), (2, "avg", at(10), 7.0)],
                                      "plant_id long, variant string, ts timestamp_ntz, reference_gti double")
    weather = spark.createDataFrame([(1, "wind_speed", at(10), 2.0), (1, "amb_temp", at(12), 20.0), (1, "wind_speed", at(12), None)],
                                    "plant_id long, kind string, ts timestamp_ntz, value double")
    assert sorted(tuple(r) for r in power.align_conditions(reference, weather).collect()) == [
        (1, at(10), 500.0, 2.0, None), (1, at(12), None, None, 20.0), (2, at(10), 7.0, None, None)]


def test_landmarks_are_the_first_and_last_light_and_the_first_maximum(spark):
    light = {4: 0.0, 5: 0.1, 9: 800.0, 10: 900.0, 11: 900.0, 12: 899.0, 17: 3.0, 18: 0.0}
    rows = [(1, at(h), v) for h, v in light.items()] + [(1, at(h, day=4), 0.0) for h in light]
    found = timeseries.solar_landmarks(spark.createDataFrame(rows, "plant_id long, ts timestamp_ntz, clearsky_ghi double")).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2024, 6, 3), at(5), at(10), at(17))]


def test_leaderboard_names_models_and_their_degree(spark):
    metrics = spark.createDataFrame([(1, "linear", 0.5, 2.0), (1, "polynomial", 0.9, 1.0), (2, "polynomial", None, 3.0)],
                                    "plant_id long, model string, r2 double, rmse double")
    degrees = spark.createDataFrame([(1, 3), (2, 4)], "plant_id long, degree int")
    assert sorted(tuple(r) for r in modelling.model_leaderboard(metrics, degrees).collect()) == [
        (1, "LinearRegression", None, 0.5, 2.0), (1, "PolynomialRegression", 3, 0.9, 1.0), (2, "PolynomialRegression", 4, None, 3.0)]


def _extent(spark):
    return spark.createDataFrame([(1, at(0, day=2), at(9, day=3)), (2, at(0, day=1), at(1, day=1))],
                                 "plant_id long, default_from timestamp_ntz, default_to timestamp_ntz")


def test_overlay_has_every_series_of_the_range(spark):
    smoothed = spark.createDataFrame([(1, "gti", "A", at(23), None), (1, "ghi", "GHI", at(10, day=2), 4.0), (1, "ca_power", "AC", at(10), 5.0),
                                      (1, "gti", "A", at(0, day=4), 6.0), (2, "gti", "A", at(10), 7.0)], "plant_id long, kind string, sensor string, ts timestamp_ntz, value double")
    reference = spark.createDataFrame([(1, "avg", at(10), 8.0), (1, "original", at(10), 9.0)], "plant_id long, variant string, ts timestamp_ntz, reference_gti double")
    sky = spark.createDataFrame([(1, at(10), 1.0), (1, at(10, day=1), 2.0)], "plant_id long, ts timestamp_ntz, clearsky_ghi double")
    own = lambda **given: {tuple(r) for r in reports.irradiance_overlay(smoothed, reference, sky, _extent(spark), **given).collect()}
    june_3 = [(1, "A", at(23), None), (1, "clearsky", at(10), 1.0), (1, "reference_gti", at(10), 8.0)]
    assert own() == {*june_3, (1, "GHI", at(10, day=2), 4.0)}
    assert own(plants=[2], date_from="2024-06-03", date_to="2024-06-03") == {(2, "A", at(10), 7.0)}


def test_timeline_describes_each_interval_in_order(spark):
    rows = [(1, "B", "stow", 3, 0, 11), (1, "A", "available", 3, 12, 23), (1, "A", "available", 3, 0, 11), (1, "A", "stow", 4, 0, 11), (2, "A", "stow", 3, 0, 11)]
    intervals = spark.createDataFrame([(p, s, v, dt.date(2024, 6, d), at(a, day=d), at(b, 59, d)) for p, s, v, d, a, b in rows],
                                      "plant_id long, sensor string, status string, day date, start_ts timestamp_ntz, end_ts timestamp_ntz")
    found = reports.status_timeline(intervals, _extent(spark)).collect()
    assert [r.description for r in found] == ["A <br>2024-06-03 00:00:00 - 2024-06-03 11:59:00 <br>available",
                                              "A <br>2024-06-03 12:00:00 - 2024-06-03 23:59:00 <br>available",
                                              "B <br>2024-06-03 00:00:00 - 2024-06-03 11:59:00 <br>stow"]
