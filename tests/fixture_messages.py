"""A small hand-written landing table (all rows are made up for the tests).

as_of is 2023-03-10; message n is published n minutes after midnight UTC.
"""

from __future__ import annotations

import datetime as _dt
import json

from obsflow.sources.messages import ENVELOPE

AS_OF = _dt.date(2023, 3, 10)
T0 = _dt.datetime(2023, 3, 10, 0, 0)

ROWS = [
    ("01", "datatype", {"id": "PRCP", "name": "Precip"}),
    ("02", "datatype", {"id": "PRCP", "name": "Precipitation"}),
    ("03", "station", {"id": "S1", "name": "LOW", "elevation": 1500, "latitude": 39.7, "longitude": -105.0}),
    ("04", "station", {"id": "S1", "name": "LOW", "elevation": 1600, "latitude": 39.7, "longitude": -105.0}),
    ("05", "station", {"id": "S2", "name": "HIGH", "elevation": 3000, "latitude": 39.2, "longitude": -106.3}),
    ("06", "station", {"id": "S3", "name": "SILENT", "latitude": 38.0, "longitude": -104.0}),
    ("07", "measurement", {"station": "S1", "datatype": "TMAX", "date": "2023-03-08T00:00:00", "value": 10.0}),
    ("08", "measurement", {"station": "S1", "datatype": "TMAX", "date": "2023-03-09T00:00:00", "value": 12.0}),
    ("09", "measurement", {"station": "S1", "datatype": "TMAX", "date": "2023-03-09T00:00:00", "value": 14.0}),
    ("10", "measurement", {"station": "S1", "datatype": "TMIN", "date": "2023-03-09T00:00:00", "value": 2.0}),
    ("11", "measurement", {"station": "S2", "datatype": "TMAX", "date": "2023-03-09T00:00:00", "value": 1.0}),
    ("12", "measurement", {"station": "S2", "datatype": "PRCP", "date": "2023-03-07T00:00:00", "value": 5.0}),
    ("13", "measurement", {"station": "S9", "datatype": "TMAX", "date": "2023-03-09T00:00:00", "value": 20.0}),
    ("14", "heartbeat", {}),
]


def envelope(message_id: str, record_type: str | None, payload, minute: int, raw: bytes | None = None,
             attributes: str | None = None):
    data = raw if raw is not None else (json.dumps(payload, sort_keys=True, indent=2).encode() if payload is not None else None)
    attrs = attributes if attributes is not None else (json.dumps({"record_type": record_type}) if record_type else None)
    return ("sub", message_id, T0 + _dt.timedelta(minutes=minute), data, attrs)


def messages(spark, extra: list[tuple] | None = None):
    rows = [envelope(mid, rt, p, int(mid)) for mid, rt, p in ROWS] + (extra or [])
    return spark.createDataFrame(rows, ENVELOPE)
