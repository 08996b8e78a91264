"""Current outputs of recurring jobs.

Every run of a job writes a folder of its own. Once that is complete, the job's
table in the session catalog is pointed at it, which replaces the earlier output
for all readers in one step: they see one complete output, and a run that stops
half-way changes nothing. Earlier folders are left to the cluster's clean-up, so
a job never deletes files. With a persistent metastore the tables outlive the
session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortclimate.session import new_run_dir
from cohortclimate.sources.files import write_json

TABLE_PREFIX = "cohortclimate_"


def output_table(job: str) -> str:
    """Name of the table that holds the current output of ``job``."""
    return f"{TABLE_PREFIX}{job}"


def publish(spark: SparkSession, job: str, path: str, schema: StructType, source: str = "json") -> None:
    """Make the complete output in ``path`` the current one of ``job``."""
    name = output_table(job)
    if spark.catalog.tableExists(name):
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, source=source, schema=schema)


def replace_json(df: DataFrame, job: str, schema: StructType, **options) -> DataFrame:
    """Write ``df`` as JSON lines, make it the current output of ``job`` and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    write_json(df, path, **options)
    publish(spark, job, path, schema)
    return spark.read.schema(schema).json(path)
