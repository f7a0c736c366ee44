"""A hand-checked edge-case batch: every delay bound, arrivals in hours 24,
25 and 26, an early arrival, and a line with no route and no delay. The
rows are made up for the test; the expected values were worked by hand."""

import pytest
from tripwright.sources.tables import TRIP_RECORDS_SCHEMA

PATH = "raw/fd00001/rawTransportDataOf_2021_01.csv"
LINES = [
    ("2021-01-01", "Bus", "Route_1", "08:00", "08:30", "10", "Station_1", "Station_2", "0"),
    ("2021-01-01", "Tram", "Route_1", "08:10", "09:24", "20", "Station_2", "Station_3", "1"),
    ("2021-01-02", "Metro", "Route_1", "09:00", "09:25", "31", "Station_3", "Station_4", "10"),
    ("2021-01-02", "Train", "Route_2", "17:00", "18:00", "90", "Station_4", "Station_5", "11"),
    ("2021-01-03", "Train", "Route_2", "17:30", "18:45", "100", "Station_5", "Station_6", "20"),
    ("2021-01-03", "Bus", "Route_3", "22:50", "24:10", "50", "Station_6", "Station_7", "21"),
    ("2021-01-04", "Tram", "Route_3", "22:59", "25:14", "40", "Station_7", "Station_8", "15"),
    ("2021-01-04", "Metro", "Route_3", "22:59", "26:14", "60", "Station_8", "Station_9", "75"),
    ("2021-01-05", "Bus", "Route_4", "03:05", "03:07", "4", "Station_9", "Station_9", "-2"),
    ("2021-01-31", "Bus", None, "12:00", "12:00", "45", "Station_10", "Station_11", None),
]

# Per line: (category, arrival, duration) in compat, then in corrected.
EXPECTED_LINES = [
    (("On Time", "08:30", 30), ("On Time", "08:30", 30)),
    (("Short Delay", "09:24", 74), ("Short Delay", "09:24", 74)),
    (("Short Delay", "09:25", 25), ("Short Delay", "09:25", 25)),
    (("Medium Delay", "18:00", 60), ("Medium Delay", "18:00", 60)),
    (("Medium Delay", "18:45", 75), ("Medium Delay", "18:45", 75)),
    (("Long Delay", "00:10", -640), ("Long Delay", "00:10", 80)),
    (("Medium Delay", "00:14", -645), ("Medium Delay", "01:14", 135)),
    (("Long Delay", "26:14", None), ("Long Delay", "02:14", 195)),
    (("On Time", "03:07", 2), ("On Time", "03:07", 2)),
    (("Long Delay", "12:00", 0), (None, "12:00", 0)),
]

EXPECTED_PEAKS = {
    "compat": {0: (45.0, True), 3: (4.0, False), 8: (10.0, False), 9: (25.5, False), 12: (45.0, True),
               18: (95.0, True), None: (60.0, True)},
    "corrected": {3: (4.0, False), 8: (15.0, False), 9: (31.0, False), 12: (45.0, True), 17: (95.0, True),
                  22: (50.0, True)},
}

EXPECTED_ROUTES = {
    "Route_1": (20.33, 3.67, 3),
    "Route_2": (95.0, 15.5, 2),
    "Route_3": (50.0, 37.0, 3),
    "Route_4": (4.0, -2.0, 1),
    None: (45.0, None, 0),
}


@pytest.fixture(scope="module")
def batch(spark):
    return spark.createDataFrame([(PATH, i + 2, *row) for i, row in enumerate(LINES)], TRIP_RECORDS_SCHEMA)


def test_rounding_is_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from tripwright.functions.metrics import rounded_mean

    cases = [(23, 40, 0.58), (-23, 40, -0.58), (1, 3, 0.33), (2, 3, 0.67), (5, 0, None), (0, 7, 0.0)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [e for _, _, e in cases]
