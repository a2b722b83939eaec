"""Publishing tables: layer namespaces, whole-table replacement and SQL over frames.

A :class:`Warehouse` names one namespace per layer (bronze, silver, gold) in
the session catalog and gives each a location below one root folder, so the
stored files of one warehouse never mix with another's. Tables are replaced
whole with ``saveAsTable`` in overwrite mode; the format is a parameter
(Parquet by default, any format the session has, such as Delta, otherwise).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from contrail.session import new_scratch_dir, scratch_root

DEFAULT_LAYERS = {"bronze": "bronze", "silver": "silver", "gold": "gold", "quarantine": "quarantine"}


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    return f"{quote_ident(namespace)}.{quote_ident(table)}"


def ensure_layer(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create a layer's namespace if it is missing; returns the namespace."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_ident(namespace)}{loc}")
    return namespace


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create a table or replace its schema and all its rows."""
    df.write.format(fmt).mode("overwrite").saveAsTable(name)


def replace_table_as(spark: SparkSession, name: str, query: str, fmt: str = "parquet") -> None:
    """Replace a table with the result of a SQL query."""
    overwrite_table(spark.sql(query), name, fmt)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a stored table by qualified name."""
    return spark.table(name)


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A relation of literal rows with a DDL schema string."""
    return spark.createDataFrame(list(rows), schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder at ``path`` holds a Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as e:  # the folder is missing or holds no table yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
            return False
        raise


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` placeholders refer to the given DataFrames."""
    return spark.sql(query, **frames)


class Warehouse:
    """Layer namespaces under one root folder, and reads and writes of their tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layers: Mapping[str, str] | None = None,
        fmt: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.layers = {**DEFAULT_LAYERS, **(layers or {})}
        self.fmt = fmt

    @classmethod
    def in_session(cls, spark: SparkSession, fmt: str = "parquet") -> "Warehouse":
        """The session's default warehouse: plain layer names, root below the scratch folder."""
        app = spark.sparkContext.applicationId
        return cls(spark, f"{scratch_root(spark)}/warehouse-{app}", fmt=fmt)

    @classmethod
    def separate(cls, spark: SparkSession, fmt: str = "parquet") -> "Warehouse":
        """A new, empty warehouse below the scratch folder, with namespaces of its own."""
        root = new_scratch_dir(spark, "warehouse")
        tag = root.rsplit("-", 1)[1]
        return cls(spark, root, {layer: f"{name}_{tag}" for layer, name in DEFAULT_LAYERS.items()}, fmt)

    def namespace(self, layer: str) -> str:
        return self.layers[layer]

    def ensure(self, layer: str) -> str:
        ns = self.namespace(layer)
        return ensure_layer(self.spark, ns, f"{self.root}/{ns}")

    def name(self, layer: str, table: str) -> str:
        return qualified(self.namespace(layer), table)

    def write(self, df: DataFrame, layer: str, table: str) -> None:
        self.ensure(layer)
        overwrite_table(df, self.name(layer, table), self.fmt)

    def read(self, layer: str, table: str) -> DataFrame:
        return read_table(self.spark, self.name(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.namespace(layer))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])
