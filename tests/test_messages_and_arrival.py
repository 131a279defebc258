"""Bus message parsing and arrival-order lateness on hand-built rows."""

import datetime as dt


from rulestream.operators.arrival import FILE, ROW, seen_before
from tests.tables import t

# Payloads are made up for the test; some are deliberately broken.
PAYLOADS = {
    1: ('{"sensorID": "s1", "regionID": "R ", "timestamp": 1643587200000, "dataType": "CO2", "value": 21.5}', None),
    2: ('﻿{"sensorID": "s2", "timestamp": "2022-01-31T00:00:00Z", "value": null, "unit": "C"}', None),
    3: ('{"sensorID": "s3", "timestamp": 1643587200000}', None),
    4: (None, "null_payload"),
    5: ('{"sensorID": "s5", "timestamp": 16435', "malformed_json"),
    6: ("[1, 2]", "malformed_json"),
    7: ('{"sensorID": "", "timestamp": 1}', "no_sensor_id"),
    8: ('{"regionID": "R", "timestamp": 1}', "no_sensor_id"),
    9: ('{"sensorID": "s9", "timestamp": "yesterday"}', "bad_timestamp"),
    10: ('{"sensorID": "s10", "timestamp": 1.5}', "bad_timestamp"),
    12: ('{"sensorID": "s12", "timestamp": 1},"x":1', "malformed_json"),
    13: ('{"sensorID": "s13", "timestamp": 1},{"sensorID": "t", "timestamp": 1}', "malformed_json"),
    14: ('{"sensorID": "s14", "timestamp": 1}] [', "malformed_json"),
    15: ('{"sensorID": "s15", "timestamp": 1}}', "malformed_json"),
    11: ('{"sensorID": "s11", "timestamp": 1, "value": "21.5"}', "bad_value"),
}


def test_seen_before_matches_a_running_maximum(spark):
    times = [5, 3, 9, 1, 7, 7, 2, 10, 4]
    rows = [("f1", i, t("2022-01-31 00:00:00") + dt.timedelta(seconds=s)) for i, s in enumerate(times)]
    df = spark.createDataFrame(rows, f"{FILE} string, {ROW} long, ts timestamp")
    got = {r[ROW]: r.seen_ts for r in seen_before(df, chunk_rows=2).collect()}
    best = None
    for i, s in enumerate(times):
        want = None if best is None else t("2022-01-31 00:00:00").replace(tzinfo=None) + dt.timedelta(seconds=best)
        assert got[i] == want, (i, got[i], want)
        best = s if best is None else max(best, s)
