"""The two starter models: a stored table of ids and a view on it.

They are the smallest example of both ways to keep a model, and of key tests on
either: the table fails them if ids are missing or repeated, and the view, which
keeps id 1 only, can't hold a missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators.quality import check_report
from obsflow.sources import tables

STARTER_ROWS = "starter_rows"
COMMENT = "Rows of the first starter model whose id is 1."


def build(rows: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Stores the first model below ``folder``, publishes the second as a view on it, and gives both."""
    spark, path = rows.sparkSession, f"{folder}/first_model"
    tables.replace_table(rows.select("id"), path)
    tables.publish_view(spark, "second_model", f"SELECT id FROM {tables.sql_name(path)} WHERE id = 1", COMMENT)
    return {"first_model": spark.read.parquet(path), "second_model": spark.table("second_model")}


def starter_example(spark: SparkSession, root: str) -> DataFrame:
    """Unique and not-null tests of the ids in both models."""
    built = build(tables.read_table(spark, root, STARTER_ROWS), tables.new_work_dir(spark, "starter_example"))
    report = check_report([(name, model, "id") for name, model in built.items()])
    return report.withColumnRenamed("table_name", "model")


STARTER_EXAMPLE_SQL = """WITH models AS (
  SELECT 'first_model' AS model, id FROM starter_rows UNION ALL SELECT 'second_model', id FROM starter_rows WHERE id = 1
),
counts AS (SELECT model, id, count(*) AS n FROM models GROUP BY model, id),
failures AS (
  SELECT m.model, coalesce(count(*) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS twice,
         coalesce(sum(n) FILTER (WHERE c.model IS NOT NULL AND id IS NULL), 0) AS missing
  FROM (VALUES ('first_model'), ('second_model')) m(model) LEFT JOIN counts c USING (model) GROUP BY m.model
)
SELECT model, 'unique' AS check_name, twice AS failures, twice = 0 AS passed FROM failures
UNION ALL SELECT model, 'not_null', missing, missing = 0 FROM failures"""
