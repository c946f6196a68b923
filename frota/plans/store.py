"""Where jobs keep the tables they write.

A ``TableStore`` is a folder below the shared storage plus a catalog namespace.
Full replacements write a new version folder and then repoint the catalog's
view of that name at it in one step, so a failure before the swap leaves the
previous version in place, and readers always find one complete table.  Tables refreshed a few
dates at a time live in ``partitioned_path(name)`` and are rewritten with
dynamic partition overwrite by the refresh jobs, which replaces only the
partitions present in the new rows.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frota import session


def _version() -> str:
    """Names that sort by time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class TableStore:
    """Tables below ``root``, registered in catalog namespace ``namespace``.

    Without an explicit namespace each root gets its own (``frota_`` plus a
    hash of the root), so two stores never see each other's tables.
    """

    spark: SparkSession
    root: str
    namespace: str | None = None

    def __post_init__(self) -> None:
        if not self.namespace:
            self.namespace = "frota_" + hashlib.sha1(self.root.rstrip("/").encode()).hexdigest()[:12]

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}/{name}"

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace} "
                       f"LOCATION '{self.root.rstrip('/')}/{self.namespace}'")

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None, descriptions: dict[str, str] | None = None) -> int:
        """Write ``df`` as the new full content of table ``name`` and return its row count.

        ``descriptions`` by column name are stored with the table.

        ``cluster_by`` range-partitions rows on those columns before writing and
        sorts within each task, so each task writes a contiguous key range into
        few files, sorted for Parquet min/max pruning.  A key that holds many
        rows is still spread over several tasks, since the range bounds come
        from a sample of all the cluster columns.
        """
        self.ensure_namespace()
        target = f"{self.path(name)}/version-{_version()}"
        out = df
        if cluster_by:
            out = out.repartitionByRange(*[F.col(c) for c in cluster_by]).sortWithinPartitions(*cluster_by)
        writer = out.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        self._point(name, target, df.schema, descriptions or {})
        return self.spark.read.parquet(target).count()

    def _point(self, name: str, location: str, schema: T.StructType, descriptions: dict[str, str]) -> None:
        """Names the version in the catalog, with the columns' types as built and their descriptions."""
        def text(value: str) -> str:
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

        columns = ", ".join(f"`{field.name}`" + (f" COMMENT {text(descriptions[field.name])}" if field.name in descriptions else "")
                            for field in schema)
        values = ", ".join(f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in schema)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} ({columns}) AS SELECT {values} FROM parquet.`{location}`")

    def location(self, name: str) -> str | None:
        """Folder of the newest complete version, found in storage, so that a new session sees it too."""
        found = session.matching_paths(self.spark, f"{self.path(name)}/version-*/_SUCCESS")
        return found[-1].removesuffix("/_SUCCESS") if found else None

    def table(self, name: str) -> DataFrame:
        location = self.location(name)
        if location is None:
            raise LookupError(f"no table {name} below {self.root}")
        return self.spark.read.parquet(location)

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def partitioned_path(self, name: str) -> str:
        return f"{self.path(name)}/current"
