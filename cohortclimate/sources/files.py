"""Row-oriented file formats: headerless CSV readings, JSON lines and CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortclimate.schemas import ENRICHED_SCHEMA, READING_SCHEMA


def read_readings_csv(spark: SparkSession, path: str,
                      schema: StructType = READING_SCHEMA) -> DataFrame:
    """Headerless CSV readings with the declared 8-column schema, all nullable.

    Empty or unparsable fields read as null.
    """
    return spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)


def read_enriched_json(spark: SparkSession, path: str,
                       schema: StructType = ENRICHED_SCHEMA) -> DataFrame:
    """JSON lines observations read with a declared schema; absent fields are null."""
    return spark.read.schema(schema).json(path)


def read_json_directory(spark: SparkSession, path: str) -> DataFrame:
    """The ``*.json`` files directly inside a folder, with column types inferred.

    Compressed ``.json.gz`` files and subfolders are ignored. A folder with
    no matching file is an error.
    """
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    matches = [s for s in fs.listStatus(hadoop_path)
               if s.isFile() and s.getPath().getName().endswith(".json")]
    if not matches:
        raise FileNotFoundError(f"no .json file directly in {path}")
    return spark.read.json([s.getPath().toString() for s in matches])


def write_json(df: DataFrame, path: str, compression: str | None = None,
               keep_nulls: bool = False, partition_by: list[str] | None = None) -> None:
    """Write JSON lines to ``path``, which must not exist yet, so nothing is ever lost.

    ``keep_nulls`` writes null fields as ``null`` instead of leaving them out.
    """
    writer = df.write.option("compression", compression or "none")
    if keep_nulls:
        writer = writer.option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_csv(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write UTF-8 CSV with a header to ``path``, which must not exist yet, optionally sorted.

    A range-partitioned sort keeps the part files in order, so reading them by
    name gives the rows in sort order without collecting them in one task.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.option("header", "true").option("encoding", "UTF-8").option("escape", '"').csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read what ``write_csv`` wrote, quotes and line breaks inside fields included."""
    return (spark.read.schema(schema).option("header", "true").option("encoding", "UTF-8")
            .option("multiLine", "true").option("escape", '"').csv(path))
