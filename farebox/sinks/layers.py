"""Storage for the bronze, silver and gold layers. Relations are named ``layer.name``."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox.session import scratch_folder
from farebox.sinks.folders import overwrite_parquet, overwrite_writer
from farebox.sources import filesystem


@dataclass(frozen=True)
class LayerFolders:
    """Layers stored as plain Parquet folders at ``root/layer/name``."""

    spark: SparkSession
    root: str

    def path(self, relation: str) -> str:
        """Return the storage path of a relation."""
        return f"{self.root}/{relation.replace('.', '/')}"

    def replace(
        self, relation: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a relation with ``df`` and read the result back."""
        return overwrite_parquet(df, self.path(relation), partition_by)


@dataclass(frozen=True)
class LayerTables(LayerFolders):
    """Layer folders registered as external tables, with one catalog schema per layer.

    ``prefix`` is prepended to schema names so that several deployments can share a catalog.
    """

    prefix: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_]*", self.prefix):
            raise ValueError(
                f"A schema prefix takes letters, digits and _, got {self.prefix!r}"
            )

    def path(self, relation: str) -> str:
        """Return a qualified path, as the catalog resolves relative paths against its warehouse."""
        return filesystem.qualify_path(self.spark, super().path(relation))

    def name(self, relation: str) -> str:
        """Return the SQL name of a relation, including the schema prefix."""
        return self.prefix + relation

    def read(self, relation: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.name(relation))

    def create_schemas(self, *layers: str) -> None:
        """Create the schemas for the given layers if they do not exist."""
        for layer in layers:
            location = self.path(layer).replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.name(layer)} LOCATION '{location}'"
            )

    def replace(
        self, relation: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        self.create_schemas(relation.partition(".")[0])
        writer = overwrite_writer(df, partition_by).option("path", self.path(relation))
        writer.format("parquet").saveAsTable(self.name(relation))
        return self.read(relation).selectExpr(*(f"`{name}`" for name in df.columns))

    def replace_view(self, relation: str, query: str) -> DataFrame:
        """Create or replace a view. Its query runs on every read, so it reflects current data."""
        self.create_schemas(relation.partition(".")[0])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(relation)} AS {query}")
        return self.read(relation)

    def drop(self, tables: Sequence[str], views: Sequence[str] = ()) -> None:
        """Drop tables and views from the catalog. Data files remain until the next overwrite."""
        for relation_type, relations in (("VIEW", views), ("TABLE", tables)):
            for relation in relations:
                self.spark.sql(f"DROP {relation_type} IF EXISTS {self.name(relation)}")


def scratch_layers(spark: SparkSession) -> LayerFolders:
    """Return empty layer folders in the shared scratch space."""
    return LayerFolders(spark, scratch_folder(spark, "layers"))


def scratch_tables(spark: SparkSession) -> LayerTables:
    """Return empty layer tables, isolated from deployed tables by a unique schema prefix."""
    return LayerTables(
        spark, scratch_folder(spark, "tables"), f"scratch_{uuid.uuid4().hex[:12]}_"
    )
