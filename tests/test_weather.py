"""The weather at departure, on rows made up for the tests."""

import datetime as dt

from tripscore.operators.weather import weather_at_departure
from tripscore.schemas import TRIP_STATION_SCHEMA, WEATHER_SCHEMA


def at(hour, minute=0):
    return dt.datetime(2024, 1, 2, hour, minute)


TRIPS = [(1, t, at(*time)) for t, time in dict(
    both_ends=(12,), late=(12, 1), latest=(18, 30), twice=(20,), unnamed=(9,), null_code=(9,), other_case=(9,), two=(9,), repeated=(12,), midnight=(1,)).items()]
STATIONS = [(1, "both_ends", "A"), (1, "late", "A"), (1, "latest", "B"), (1, "twice", "B"), (1, "null_code", None), (1, "other_case", "a"),
            (1, "two", "A"), (1, "two", "B"), (1, "repeated", "A"), (1, "repeated", "A"), (1, "repeated", None), (2, "unnamed", "A"), (1, "midnight", "B")]
WEATHER = [(1, "A", at(6), 1.0, None, None, "n/a"), (2, "B", at(17), 2.0, 0.0, 3.0, ""), (3, "B", at(18), None, None, None, None),
           (4, "B", at(19), 4.0, 0.0, 3.0, "x"), (9, "B", at(20), 5.0, 0.0, 3.0, "y"), (5, "B", at(20), 6.0, 0.0, 3.0, "z"),
           (6, "B", at(0) - dt.timedelta(hours=4), 7.0, 0.0, 3.0, "night")]


def found(spark, trips=TRIPS, stations=STATIONS, weather=WEATHER, hours=6.0):
    rows = weather_at_departure(spark.createDataFrame(trips, "vehicle_id long, trip_id string, min_time timestamp_ntz"),
                                spark.createDataFrame(stations, TRIP_STATION_SCHEMA), spark.createDataFrame(weather, WEATHER_SCHEMA), hours)
    return {r["trip_id"]: (r["outcome"], r["station_code"], r["obs_id"], r["age_h"]) for r in rows.collect()}


def test_each_trip_has_one_outcome(spark):
    assert found(spark) == {
        "both_ends": ("matched", "A", 1, 6.0), "repeated": ("matched", "A", 1, 6.0), "late": ("no_report", "A", None, None),
        "latest": ("matched", "B", 3, 0.5), "twice": ("matched", "B", 9, 0.0), "midnight": ("matched", "B", 6, 5.0),
        "unnamed": ("no_station", None, None, None), "null_code": ("no_station", None, None, None),
        "other_case": ("unknown_station", "a", None, None), "two": ("several_stations", None, None, None)}


def test_no_limit_but_the_same_time(spark):
    got = found(spark, hours=0)
    assert got["twice"] == ("matched", "B", 9, 0.0) and got["latest"][0] == "no_report"


def test_empty_tables(spark):
    assert found(spark, trips=[]) == {}
    assert {v[0] for v in found(spark, stations=[]).values()} == {"no_station"}
    assert "matched" not in {v[0] for v in found(spark, weather=[]).values()}
