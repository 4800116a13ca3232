"""Refreshes that read only new messages give the tables of a rebuild."""

from __future__ import annotations

import os

from fixture_messages import envelope, messages
from obsflow.plans import incremental, models
from obsflow.sources.snapshots import SnapshotStore, difference

DAY = 24 * 60


def test_monthly_refreshes_equal_a_rebuild_and_keep_untouched_months(spark, work):
    # Made-up messages of the following month: a moved station, a revised and a repeated reading, a new type name.
    late = [
        envelope("60", "station", {"id": "S2", "name": "HIGH", "elevation": 3100, "latitude": 39.2, "longitude": -106.3}, 25 * DAY),
        envelope("61", "measurement", {"station": "S1", "datatype": "TMAX", "date": "2023-04-01", "value": 11}, 25 * DAY),
        envelope("62", "measurement", {"station": "S1", "datatype": "TMIN", "date": "2023-03-09", "value": 2.0}, 26 * DAY),
        envelope("63", "datatype", {"id": "TMAX", "name": "Highest"}, 26 * DAY),
        envelope("64", "measurement", {"datatype": "TMAX", "value": 1}, 26 * DAY),
        envelope("65", "measurement", {"datatype": "TMAX", "value": 2}, 27 * DAY),
        envelope("66", "measurement", {"station": "S1", "datatype": "PRCP", "date": "1999-01-01", "value": 2}, 60 * DAY),
    ]
    msgs = messages(spark, late)
    report = {tuple(r[:2]): tuple(r[2:]) for r in incremental.refresh_months(msgs, work).collect()}
    months = sorted({month for month, _ in report})
    assert [m.month for m in months] == [3, 4, 5]
    assert report[months[1], "station_dim"] == (3, 1, 1)
    assert report[months[1], "measurement"] == (report[months[0], "measurement"][0] + 2, 2, 0)
    assert report[months[1], "measurement_type_dim"] == (4, 1, 0)
    assert report[months[2], "temperature"] == (report[months[1], "temperature"][0], 0, 0)

    store = SnapshotStore(spark, os.path.join(work, "warehouse"))
    last = store.latest()
    schemas = {"station_dim": incremental.STATIONS, "measurement_type_dim": incremental.TYPES,
               "measurement": incremental.FACTS, "temperature": incremental.TEMPERATURES}
    for name, built in models.build_all(msgs).items():
        columns = [c for c in built.columns if c != "loaded_at"]
        assert difference(store.read(last, name, schemas[name]), built, columns) == (0, 0), name
    # Every refresh wrote one month (or none for the rows without a date) and took over the folders of the others.
    facts = last.parts["measurement"]
    by_month = {month.split("=")[1]: batch for month, batch in facts.items()}
    assert len({by_month[m] for m in ("2023-03-01", "2023-04-01", "1999-01-01")}) == 3
    assert incremental.refresh_months(msgs, work).count() == 0


def test_months_are_written_in_one_pass(spark, work, monkeypatch):
    monkeypatch.delattr("pyspark.sql.classic.dataframe.DataFrame.repartitionByRange")  # would compute the rows twice
    assert incremental.refresh_months(messages(spark, []), work).count() == 4
