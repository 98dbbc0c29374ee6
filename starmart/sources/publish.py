"""Publishing models and raw tables to the catalog.

Tables are replaced atomically from a reader's point of view: the new rows
are written in full to a fresh folder first, and only then does the catalog
entry switch to it (``ALTER TABLE ... SET LOCATION``).  A failed or
interrupted write therefore leaves the previous contents in place, the table
keeps its definition, comment and dependent views, and a rerun simply writes
another fresh folder.  Superseded folders are kept for rollback; pruning them
is left to the storage retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def quote(identifier: str) -> str:
    """Quote one identifier for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def qualified(database: str, name: str) -> str:
    return f"{quote(database)}.{quote(name)}"


def resolve_database(spark: SparkSession, database: str | None) -> str:
    """The given database name trimmed of spaces, or the current database."""
    if database is None or not database.strip():
        return spark.catalog.currentDatabase()
    return database.strip()


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")


def table_exists(spark: SparkSession, database: str, name: str) -> bool:
    return spark.catalog.tableExists(qualified(database, name))


def database_location(spark: SparkSession, database: str) -> str:
    """The storage folder of a catalog database."""
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def new_version_location(spark: SparkSession, database: str, name: str) -> str:
    """A folder no earlier run has used, beside the database's tables."""
    return f"{database_location(spark, database)}/_versions/{name}/{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, location: str):
    """A Hadoop path and its file system, for listing and renaming on any storage."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder this process created in the current run."""
    path, fs = hadoop_path(spark, location)
    if fs.exists(path):
        fs.delete(path, True)


def table_location(spark: SparkSession, database: str, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, name)}").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"{database}.{name} has no location")


def write_version(df: DataFrame, database: str, name: str,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` in full to a fresh folder and return its location."""
    spark = df.sparkSession
    location = new_version_location(spark, database, name)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(location)
    except Exception:
        remove_own_folder(spark, location)
        raise
    return location


def _schemas_match(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def retire_table(spark: SparkSession, database: str, name: str) -> str:
    """Move a table whose definition no longer fits out of the way, data intact.

    Dropping could delete files this run did not write; the table is renamed
    instead, and its rows stay readable under the new name.
    """
    retired = f"{name}__superseded_{uuid.uuid4().hex[:8]}"
    spark.sql(f"ALTER TABLE {qualified(database, name)} RENAME TO {qualified(database, retired)}")
    return retired


def switch_location(spark: SparkSession, database: str, name: str, location: str) -> None:
    """Point an existing table at a fully written folder."""
    table = qualified(database, name)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {table}")


def create_table_at(spark: SparkSession, database: str, name: str, location: str,
                    partition_by: list[str] | None = None, schema: T.StructType | None = None) -> None:
    """Register a new table over a written folder; fails if the name is taken.

    A partitioned table needs its ``schema``.
    """
    columns = parts = ""
    if partition_by:
        columns = " (" + ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ")"
        parts = " PARTITIONED BY (" + ", ".join(quote(c) for c in partition_by) + ")"
    spark.sql(f"CREATE TABLE {qualified(database, name)}{columns} USING parquet{parts} "
              f"LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {qualified(database, name)}")


def publish_table(df: DataFrame, name: str, database: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Rebuild table ``database.name`` in full from ``df``.

    The previous contents stay visible until the new ones are complete.  If
    the model's columns changed, the old table is renamed aside (see
    :func:`retire_table`) and a new one is created.  Returns the qualified
    table name.
    """
    spark = df.sparkSession
    db = resolve_database(spark, database)
    ensure_database(spark, db)
    location = write_version(df, db, name, partition_by)
    if table_exists(spark, db, name):
        current = spark.table(qualified(db, name)).schema
        if _schemas_match(current, df.schema) and not partition_by:
            switch_location(spark, db, name, location)
            return f"{db}.{name}"
        retire_table(spark, db, name)
    try:
        create_table_at(spark, db, name, location, partition_by, df.schema)
    except Exception:
        remove_own_folder(spark, location)
        raise
    return f"{db}.{name}"


def attach_table(spark: SparkSession, location: str, name: str, database: str,
                 fmt: str = "parquet") -> str:
    """Register existing files as table ``database.name`` without copying them.

    A new table is created over ``location``; an existing one is pointed at
    it.  The files are only read, never moved or deleted.
    """
    ensure_database(spark, database)
    if table_exists(spark, database, name):
        current = spark.table(qualified(database, name)).schema
        incoming = spark.read.format(fmt).load(location).schema
        if _schemas_match(current, incoming):
            switch_location(spark, database, name, location)
            return f"{database}.{name}"
        retire_table(spark, database, name)
    spark.sql(f"CREATE TABLE {qualified(database, name)} USING {fmt} LOCATION '{location}'")
    return f"{database}.{name}"


def publish_view(spark: SparkSession, select_sql: str, name: str,
                 database: str | None = None) -> str:
    """Create or replace persistent view ``database.name`` as ``select_sql``.

    A persistent view stores its SQL text, so it always reflects the current
    rows of the tables it reads.
    """
    db = resolve_database(spark, database)
    ensure_database(spark, db)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(db, name)} AS {select_sql}")
    return f"{db}.{name}"
