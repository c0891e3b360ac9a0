"""Small hand-built telemetry tables with known answers.

All rows are made up for the tests.  Times are on 2024-01-01.
"""

import datetime as dt

from tripscore.schemas import ACCEL_SCHEMA, DRIVE_SCHEMA, TRIP_SCHEMA


def t(hh, mm=0, ss=0):
    return dt.datetime(2024, 1, 1, hh, mm, ss)


# (vehicle, trip, time, velocity, coolant, load, fuel, iat, rpm, has engine row)
SAMPLES = [
    (1, "a", t(8), 20.0, 80.0, 30.0, 60.0, 10.0, 1500.0, True),
    (1, "a", t(8, 30), 40.0, 90.0, 50.0, 55.0, 14.0, 2500.0, True),
    (1, "a", t(9), 99.0, None, None, None, None, None, False),
    (1, "b", t(10), 10.0, 70.0, 20.0, 50.0, 0.0, 1000.0, True),
    (1, "b", t(12), None, 85.0, None, 40.0, -2.0, 1200.0, True),
    (2, "c", t(8), 0.0, 60.0, 5.0, 70.0, 8.0, 800.0, True),
    (2, "c", t(8, 10), 0.0, 65.0, 5.0, 70.0, 8.0, 800.0, True),
    (2, "d", t(9), 30.0, 75.0, 25.0, 69.0, 9.0, 1800.0, True),
    (3, "e", t(7), 50.0, 80.0, 40.0, 90.0, 5.0, 2000.0, True),
    (3, "e", t(8), 70.0, 88.0, 45.0, 80.0, 6.0, 2600.0, True),
    (3, "f", t(13), 60.0, 82.0, 55.0, 78.0, 15.0, 2400.0, True),
    (3, "f", t(14), 80.0, 95.0, 70.0, 66.0, 18.0, 3200.0, True),
]

ACCEL = [("a", 2.0, 5.0), ("b", 0.0, 6.0), ("c", 1.0, 1.0), ("d", 1.0, 0.0), ("f", 4.0, 1.0), ("z", 9.0, 9.0)]


def tables(spark, extra_drive=(), extra_accel=()):
    received = t(23)
    trip = spark.createDataFrame([(v, tr, ts, vel, received) for v, tr, ts, vel, *_ in SAMPLES], TRIP_SCHEMA)
    drive_rows = [(v, tr, ts, c, lo, f, i, r, received)
                  for v, tr, ts, _, c, lo, f, i, r, has in SAMPLES if has]
    drive_rows += [row + (received,) for row in extra_drive]
    drive = spark.createDataFrame(drive_rows, DRIVE_SCHEMA)
    accel_rows = [(tr, b10, b3, *([None] * 6)) for tr, b10, b3 in list(ACCEL) + list(extra_accel)]
    accel = spark.createDataFrame(accel_rows, ACCEL_SCHEMA)
    return trip, drive, accel
