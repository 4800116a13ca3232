"""Building the warehouse with strict casts: text that isn't a value fails its model.

The lenient models turn such text into NULL.  Here a model with a bad message in
its input isn't built, nor is any that is built on it, and their stored tables
stay as they were.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.decode import unreadable_values
from obsflow.operators.keyed import load_time
from obsflow.plans import models, warehouse
from obsflow.plans.landing import messages
from obsflow.plans.sqlparts import DECIMAL_NUMBER, MODELS_CTE, lenient_day, text_field
from obsflow.sources import tables
from obsflow.sources.messages import DATATYPE, MEASUREMENT, STATION

# Each model with the record type it reads and the models it is built from, in building order.
MODELS = {
    "station_dim": (STATION, []),
    "measurement_type_dim": (DATATYPE, []),
    "measurement": (MEASUREMENT, []),
    "temperature": (None, ["station_dim", "measurement_type_dim", "measurement"]),
}


def build_strictly(msgs: DataFrame, folder: str, work: str, at: _dt.datetime | None = None) -> DataFrame:
    """Builds and stores the models below ``folder``; one row per model with its outcome.

    ``status`` is 'failed' for a model with bad messages, 'skipped' for one built
    from a model that isn't built, else 'built'.  ``bad_messages`` counts message
    ids, also of versions that a newer one replaces.
    """
    spark, at = msgs.sparkSession, at or load_time()
    bad = unreadable_values(msgs).groupBy("record_type").agg(F.count_distinct("message_id").alias("n"))
    counts = {r.record_type: r.n for r in bad.collect()}

    def path(name: str) -> str:
        return f"{folder}/{name}"

    def store(name: str) -> DataFrame:
        if name == "station_dim":
            return warehouse.merge_stations(spark, path(name), warehouse.station_source(msgs, at), work)
        if name == "measurement":
            return warehouse.merge_facts(spark, path(name), warehouse.fact_source(msgs, at), work)
        rows = models.measurement_type_dim(msgs, at) if name == "measurement_type_dim" else models.temperature(
            built["measurement"], built["station_dim"], built["measurement_type_dim"], at)
        tables.replace_table(rows, path(name))
        return spark.read.parquet(path(name))

    built, report = {}, []
    for name, (record_type, needed) in MODELS.items():
        failures = counts.get(record_type, 0)
        status = "failed" if failures else "built" if built.keys() >= set(needed) else "skipped"
        if status == "built":
            built[name] = store(name)
        report.append((name, status, failures, built[name].count() if name in built else 0))
    return spark.createDataFrame(report, "model string, status string, bad_messages bigint, built_rows bigint")


def strict_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of a strict build from the whole landing table."""
    work = tables.new_work_dir(spark, "strict_refresh")
    return build_strictly(messages(spark, root), f"{work}/warehouse", work)


def _bad_number(key: str) -> str:
    text = f"json_extract_string(_obj, '$.{key}')"
    return f"coalesce(json_type(_obj, '$.{key}') = 'VARCHAR' AND NOT regexp_full_match({text}, '{DECIMAL_NUMBER}'), false)"


STRICT_REFRESH_SQL = f"""WITH {MODELS_CTE},
bad AS (
  SELECT count(DISTINCT message_id) FILTER (WHERE record_type = 'station' AND (
           {_bad_number('elevation')} OR {_bad_number('latitude')} OR {_bad_number('longitude')})) AS stations,
         count(DISTINCT message_id) FILTER (WHERE record_type = 'measurement' AND (
           {_bad_number('value')} OR (day_text IS NOT NULL AND {lenient_day('day_text')} IS NULL))) AS readings
  FROM (SELECT *, {text_field('_obj', 'date')} AS day_text FROM payload)
),
mart AS (
  SELECT count(*) AS n FROM measurement_day m JOIN station_dim s ON m.station_id = s.id
  JOIN measurement_type_dim t ON m.measurement_type_id = t.id WHERE t.id IN ('TMIN', 'TMAX')
)
SELECT 'station_dim' AS model, if(stations > 0, 'failed', 'built') AS status, stations AS bad_messages,
       if(stations > 0, 0, (SELECT count(*) FROM station_dim)) AS built_rows FROM bad
UNION ALL SELECT 'measurement_type_dim', 'built', 0, (SELECT count(*) FROM measurement_type_dim)
UNION ALL SELECT 'measurement', if(readings > 0, 'failed', 'built'), readings,
       if(readings > 0, 0, (SELECT count(*) FROM measurement_day)) FROM bad
UNION ALL SELECT 'temperature', if(stations + readings > 0, 'skipped', 'built'), 0,
       if(stations + readings > 0, 0, (SELECT n FROM mart)) FROM bad"""
