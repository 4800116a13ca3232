"""Streams end equal to the batch result for any micro-batch split and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from obsflow.operators import decode, quality
from obsflow.operators.keyed import latest_per_key
from obsflow.plans import models
from obsflow.plans.warehouse import FACT_TABLE, STATION_TABLE
from obsflow.sources import tables
from obsflow.sources.messages import ENVELOPE, land_messages, read_landed
from obsflow.streaming import jobs as streams
from support import assert_same, data_dir

PARTS = 4


def _split(root: str, out: str, parts: int = PARTS) -> list[tuple[str, object]]:
    """The landing table cut into ``parts`` files in publish order (not yet written)."""
    t = pq.read_table(tables.table_path(root, tables.WEATHER_MESSAGES)).sort_by("publish_time")
    size = -(-t.num_rows // parts)
    os.makedirs(out, exist_ok=True)
    return [(os.path.join(out, f"part-{i:03d}.parquet"), t.slice(i * size, size)) for i in range(parts)]


def _publish(parts: list[tuple[str, object]]) -> None:
    for path, table in parts:
        pq.write_table(table, path)


def _run_in_two_goes(run, work: str, root: str):
    """Run a stream on the first half of the files, stop, then restart on all."""
    src = os.path.join(work, "source")
    paths = _split(root, src)
    _publish(paths[: PARTS // 2])
    run(src)
    _publish(paths[PARTS // 2:])
    return run(src)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def _batch_messages(spark, root):
    return tables.read_table(spark, root, tables.WEATHER_MESSAGES)


def test_land_stream_keeps_every_row_once(spark, work, root):
    out = _run_in_two_goes(lambda src: streams.land(spark, src, work, max_files_per_trigger=1), work, root)
    batch = _batch_messages(spark, root)
    cols = ["subscription_name", "message_id", "publish_time", "data", "attributes"]
    assert _rows(out, cols) == _rows(batch, cols)
    want_types = _rows(batch.select(F.col("message_id"), decode.record_type("attributes").alias("rt")), ["message_id", "rt"])
    assert _rows(out, ["message_id", "record_type"]) == want_types


def test_landing_tells_empty_record_types_from_missing_ones(spark, work):
    attributes = ['{"record_type":""}', "{}", None, '{"record_type":"station"}', '{"record_type":" "}']
    rows = spark.createDataFrame([(None, str(i), None, None, a) for i, a in enumerate(attributes)], ENVELOPE)
    rows.write.parquet(f"{work}/source")
    land_messages(rows, f"{work}/batch")
    for landed in (streams.land(spark, f"{work}/source", work), read_landed(spark, f"{work}/batch")):
        assert {r.message_id: r.record_type for r in landed.collect()} == {"0": "", "1": None, "2": None, "3": "station", "4": " "}
        assert landed.where("record_type = 'station'").count() == 1


def test_dedup_stream_lands_each_id_once(spark, work, root):
    out = _run_in_two_goes(lambda src: streams.dedup(spark, src, work, max_files_per_trigger=1), work, root)
    batch = _batch_messages(spark, root)
    assert out.count() == out.select("message_id").distinct().count() == batch.select("message_id").distinct().count()


def test_route_count_stream_equals_batch(spark, work, root):
    out = _run_in_two_goes(lambda src: streams.route_counts(spark, src, work, max_files_per_trigger=1), work, root)
    want = quality.route_counts(_batch_messages(spark, root))
    cols = ["record_type", "messages", "distinct_message_ids"]
    assert _rows(out, cols) == _rows(want, cols)


def test_decode_quarantine_stream(spark, work, root):
    out = _run_in_two_goes(
        lambda src: streams.decode_with_quarantine(spark, src, work, max_files_per_trigger=1), work, root)
    msgs = _batch_messages(spark, root)
    readable = msgs.where(decode.payload_problem(F.col("data")).isNull())
    want = decode.typed_measurements(decode.decode_measurements(readable))
    assert _rows(out, want.columns) == _rows(want, want.columns)
    bad = spark.read.parquet(os.path.join(work, "quarantine"))
    want_bad = quality.payload_quarantine(decode.route(msgs, "measurement"))
    assert _rows(bad, want_bad.columns) == _rows(want_bad, want_bad.columns)


def _assert_merged_stations(spark, root, out):
    stored = tables.read_table(spark, root, tables.STORED_STATIONS).select(*STATION_TABLE).drop("loaded_at")
    incoming = models.station_versions(_batch_messages(spark, root)).where("id IS NOT NULL")
    newest = latest_per_key(stored.where("id IS NOT NULL").unionByName(incoming), ["id"])
    want = newest.unionByName(stored.where("id IS NULL"))
    cols = [c for c in STATION_TABLE if c != "loaded_at"]
    assert _rows(out, cols) == _rows(want, cols)


def test_station_upsert_stream_equals_batch_merge(spark, work, root):
    out = _run_in_two_goes(
        lambda src: streams.upsert_stations(spark, src, root, work, max_files_per_trigger=1), work, root)
    _assert_merged_stations(spark, root, out)


def _stop_at(monkeypatch, function: str, ending: str, empty_target: bool = False):
    """Let one function of ``tables`` fail, once, when it writes a path with this ending."""
    real, stopped = getattr(tables, function), []

    def stopping(df, path, *args, **options):
        if not stopped and path.endswith(ending):
            stopped.append(path)
            if empty_target:
                df.limit(0).write.mode("overwrite").parquet(path)
            raise RuntimeError("stopped by the test")
        return real(df, path, *args, **options)

    monkeypatch.setattr(tables, function, stopping)


@pytest.mark.parametrize("function,ending,empty_target", [
    ("replace_table", "/merged", False),
    ("replace_from", "/station_dim", False),
    ("replace_from", "/station_dim", True),
], ids=["changes stored", "merged rows stored", "old rows removed"])
def test_station_stream_resumes_after_a_stop_inside_a_batch(spark, work, root, monkeypatch, function, ending, empty_target):
    src = os.path.join(work, "source")
    _publish(_split(root, src, 2))
    _stop_at(monkeypatch, function, ending, empty_target)
    with pytest.raises(StreamingQueryException):
        streams.upsert_stations(spark, src, root, work, max_files_per_trigger=1)
    _assert_merged_stations(spark, root, streams.upsert_stations(spark, src, root, work, max_files_per_trigger=1))


def test_fact_upsert_stream_equals_batch_merge(spark, work, root):
    out = _run_in_two_goes(
        lambda src: streams.upsert_measurements(spark, src, root, work, max_files_per_trigger=2), work, root)
    stored = tables.read_table(spark, root, tables.STORED_MEASUREMENTS).select(*FACT_TABLE).drop("loaded_at")
    keys = models.FACT_KEYS
    complete = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    incoming = models.typed_readings(_batch_messages(spark, root)).where(complete)
    newest = latest_per_key(stored.where(complete).unionByName(incoming), keys)
    want = newest.unionByName(stored.where(~complete))
    cols = [c for c in FACT_TABLE if c != "loaded_at"]
    assert _rows(out, cols) == _rows(want, cols)


def test_replayed_batch_changes_nothing(spark, work, root):
    table, quarantine = os.path.join(work, "st"), os.path.join(work, "q")
    from obsflow.plans.warehouse import copy_stations
    copy_stations(spark, root, table)
    handler = streams.station_upsert_handler(spark, table, quarantine, work)
    batch = _batch_messages(spark, root)
    handler(batch, 0)
    first = _rows(spark.read.parquet(table), STATION_TABLE)
    handler(batch, 0)
    assert _rows(spark.read.parquet(table), STATION_TABLE) == first


def test_temperature_mart_stream_equals_batch_after_a_stop_before_the_mart_write(spark, work, root, monkeypatch):
    src = os.path.join(work, "source")
    _publish(_split(root, src, 2))
    _stop_at(monkeypatch, "staged_replace", "/temperature")
    with pytest.raises(StreamingQueryException):
        streams.temperature_mart(spark, src, work, max_files_per_trigger=1)
    out = streams.temperature_mart(spark, src, work, max_files_per_trigger=1)
    m = _batch_messages(spark, root)
    want = models.temperature(models.measurement(m), models.station_dim(m), models.measurement_type_dim(m))
    cols = [c for c in want.columns if c != "loaded_at"]
    assert _rows(out, cols) == _rows(want, cols)


@pytest.mark.parametrize("job,sql", [
    (streams.stream_dedup_messages, streams.STREAM_DEDUP_MESSAGES_SQL),
    (streams.stream_land_messages, streams.STREAM_LAND_MESSAGES_SQL),
    (streams.stream_decode_quarantine, streams.STREAM_DECODE_QUARANTINE_SQL),
], ids=["dedup", "land", "decode_quarantine"])
def test_stream_final_state_matches_reference_sql(spark, job, sql):
    odd = data_dir("odd")
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job", [streams.stream_decode_quarantine, streams.stream_temperature_mart], ids=lambda job: job.__name__)
def test_batches_are_not_kept_in_memory(spark, monkeypatch, job):
    monkeypatch.delattr("pyspark.sql.classic.dataframe.DataFrame.persist")
    assert job(spark, data_dir("odd")).count() > 0
