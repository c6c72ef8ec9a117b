"""Catalog schemas that expose a warehouse's tables. Every writer keeps them in sync."""

from pyspark.sql import SparkSession

from gridhouse.functions.text import literal, quoted
from gridhouse.model import Table
from gridhouse.runtime import files
from gridhouse.sources.tables import StoredTable

_SCHEMAS_DIR = "_schemas"


def qualified(schema: str, name: str) -> str:
    """Return the quoted, schema-qualified name of a table or view."""
    return f"{quoted(schema)}.{quoted(name)}"


def create_schema(spark: SparkSession, location: str, schema: str) -> None:
    """Create a catalog schema and the warehouse folder that marks it as attached."""
    schema_path = files.join(files.qualify_path(spark, location), _SCHEMAS_DIR, schema)
    files.make_folder(spark, schema_path)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} "
        f"COMMENT {literal(_schema_comment(spark, location))} LOCATION {literal(schema_path)}"
    )


def has_schema_conflict(spark: SparkSession, location: str, schema: str) -> bool:
    """Return whether the schema exists in the catalog but does not belong to this warehouse."""
    catalog = spark.catalog
    name = quoted(schema)
    expected_comment = _schema_comment(spark, location)
    return (
        catalog.databaseExists(name)
        and catalog.getDatabase(name).description != expected_comment
    )


def list_attached_schemas(spark: SparkSession, location: str) -> list[str]:
    """Return the schemas attached to a warehouse that exist in this session's catalog."""
    folder = files.join(location, _SCHEMAS_DIR)
    recorded = files.list_names(spark, folder) if files.exists(spark, folder) else []
    existing = [
        schema for schema in recorded if spark.catalog.databaseExists(quoted(schema))
    ]
    return [
        schema
        for schema in existing
        if not has_schema_conflict(spark, location, schema)
    ]


def register_external_table(
    stored_table: StoredTable, schema: str, table: Table
) -> None:
    """Register a stored table as an external table, so dropping it never deletes its files."""
    spark = stored_table.spark
    name = qualified(schema, table.name)
    columns_ddl = ", ".join(
        f"{quoted(column)} {dtype}" for column, dtype in table.types.items()
    )
    partition_ddl = (
        f"PARTITIONED BY ({table.partition_column})" if table.partition_column else ""
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_ddl} "
        f"COMMENT {literal(table.grain)} LOCATION {literal(files.qualify_path(spark, stored_table.path))}"
    )
    refresh_table(spark, schema, table)


def refresh_table(spark: SparkSession, schema: str, table: Table) -> None:
    """Refresh catalog metadata to pick up newly written files and season partitions."""
    if table.partition_column:
        spark.sql(f"REPAIR TABLE {qualified(schema, table.name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(qualified(schema, table.name))


def _schema_comment(spark: SparkSession, location: str) -> str:
    return f"Race warehouse at {files.qualify_path(spark, location)}"
