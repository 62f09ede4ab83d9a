"""Back up and restore tables as CSV files under ``data/<table>``, with their DDL in ``schema/<table>.sql``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructType

from navlake.sources.filesystem import FileSystem
from navlake.tables import to_ddl

# Doubled quotes instead of backslash escapes, no trimming and microsecond timestamps let values round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Multiline CSV files are not splittable on read, so cap their size.
_ROWS_PER_FILE = 2_000_000


def write_backup(df: DataFrame, backup_dir: str, table_name: str) -> int:
    """Back up one table and return its row count. The DDL file is written last and acts as a completion marker."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.options(emptyValue="", timestampNTZFormat=_TIMESTAMP_FORMAT).csv(
        f"{backup_dir}/data/{table_name}"
    )
    column_defs = ",\n".join(
        f"  {to_ddl({column: dtype.upper()})}" for column, dtype in df.dtypes
    )
    ddl = f"-- rows: {observation.get['rows']}\nCREATE TABLE {table_name} (\n{column_defs}\n) USING parquet;\n"
    FileSystem(df.sparkSession, backup_dir).create_text(
        f"{backup_dir}/schema/{table_name}.sql", ddl
    )
    return observation.get["rows"]


def read_backup(
    spark: SparkSession, backup_dir: str, table_name: str
) -> tuple[DataFrame, int]:
    """Return a table read with its saved schema, and its exported row count. Empty strings are read as null."""
    ddl = FileSystem(spark, backup_dir).read_text(
        f"{backup_dir}/schema/{table_name}.sql"
    )
    exported_count = int(ddl.splitlines()[0].removeprefix("-- rows:"))
    schema = StructType.fromDDL(ddl[ddl.index("(") + 1 : ddl.rindex(")")])
    has_string_columns = any(field.dataType == StringType() for field in schema)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=has_string_columns, mode="FAILFAST"
    )
    return reader.csv(f"{backup_dir}/data/{table_name}"), exported_count
