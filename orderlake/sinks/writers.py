"""Publishing a DataFrame to a folder, a catalog table or a warehouse table.

All three replace their destination. CSV is written so standard readers
get the text back: values keep their edge white space and inner quotes are
doubled. NULL is an empty field; an empty string is written as ``""`` but
Spark's reader returns both as NULL. Part files are compressed with gzip,
which CSV readers open as they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from orderlake.schema import NET, NET_WRITTEN

# Options that make Spark's CSV writer and reader round-trip text exactly.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A middle level: a fifth smaller than the fastest, in about the same time.
COMPRESSED = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def for_writing(df: DataFrame) -> DataFrame:
    """Rename the net sales column to its published name with the hyphen."""
    return df.withColumnRenamed(NET, NET_WRITTEN) if NET in df.columns else df


def from_written(df: DataFrame) -> DataFrame:
    """Rename the published net sales column back to its DataFrame name."""
    return df.withColumnRenamed(NET_WRITTEN, NET) if NET_WRITTEN in df.columns else df


def write_csv_folder(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with headed CSV part files.

    Parts are written in parallel by default. ``single_file`` gives one
    file; for an already ordered, small result (a ranking) this keeps the
    rank order in the file.
    """
    out = for_writing(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS, **COMPRESSED).csv(path)


def read_csv_folder(spark, path: str, schema=None) -> DataFrame:
    """Read a folder written by :func:`write_csv_folder`; columns are text unless a schema is given."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return from_written(reader.csv(path))


def write_catalog_table(
    df: DataFrame, name: str, fmt: str = "csv", path: str | None = None, single_file: bool = False
) -> None:
    """Replace catalog table ``name`` (CSV-backed with a header by default).

    With ``path`` the table's files live there (an external table);
    otherwise the catalog's warehouse folder holds them.
    """
    out = for_writing(df)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, **COMPRESSED)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


@dataclass(frozen=True)
class Warehouse:
    """Where warehouse tables go.

    ``fmt`` and ``options`` configure a DataFrame writer, for example the
    ``snowflake`` or ``jdbc`` format with connection options; each table is
    addressed by the ``dbtable`` option. A file format such as ``parquet``
    with ``path_root`` stores table ``t`` under ``<path_root>/<t>`` instead,
    for environments without a database.
    """

    fmt: str = "snowflake"
    options: dict = field(default_factory=dict)
    path_root: str | None = None


def write_warehouse_table(df: DataFrame, table: str, warehouse: Warehouse, single_file: bool = False) -> None:
    """Replace ``table`` in the external warehouse."""
    out = for_writing(df)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite").format(warehouse.fmt).options(**warehouse.options)
    if warehouse.path_root:
        writer.save(f"{warehouse.path_root.rstrip('/')}/{table}")
    else:
        writer.option("dbtable", table).save()


def read_warehouse_table(spark, table: str, warehouse: Warehouse) -> DataFrame:
    """Read back a table written by :func:`write_warehouse_table`."""
    reader = spark.read.format(warehouse.fmt).options(**warehouse.options)
    if warehouse.path_root:
        return from_written(reader.load(f"{warehouse.path_root.rstrip('/')}/{table}"))
    return from_written(reader.option("dbtable", table).load())
