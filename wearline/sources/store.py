"""Job output storage: versioned Parquet tables with atomic commits, and run reports."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearline.functions.sqltext import quoted
from wearline.operators.readings import union_all
from wearline.operators.skew import sparse_lookup_join
from wearline.runtime import run_concurrently, new_scratch_path
from wearline.sources.files import Folder
from wearline.sources.versions import VersionLog

log = logging.getLogger(__name__)

# Minimum number of small parts that triggers compaction into a single part.
PARTS_PER_COMPACTION = 8


class VersionedTable:
    """A Parquet table in which each overwrite, append or upsert commits a new version.

    A version is a list of Parquet directories, called *parts*. An append or upsert adds a part, so
    its cost scales with the size of the change, not of the table. Parts are merged on read: rows in
    later parts supersede earlier rows with the same ``key``, which must not be null.
    ``partition_by`` enables partition pruning, and ``sort_by`` enables Parquet page skipping.

    Streaming jobs number versions by micro-batch and read with ``before`` set to that version.
    A batch replayed after a restart therefore sees the same input, and its writes are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._versions = VersionLog(spark, path)
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)

    def exists(self, version: int | None = None) -> bool:
        """Return whether ``version`` (by default, any version) has been committed."""
        return (
            bool(self._versions.latest())
            if version is None
            else self._versions.has(version)
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._versions.publish(partial(self._write_part, df, {}), version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table, which must not have a key."""
        if self._key:
            raise ValueError(f"{self._path} has a key; merge into it instead")
        self._versions.publish(partial(self._add_part, df, version), version)

    def merge(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, replacing all existing rows that have a matching key."""
        if not self._key:
            raise ValueError(f"{self._path} has no key to merge on")
        self._versions.publish(partial(self._add_part, df, version), version)

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or the latest version earlier than ``before``.

        If there is no such version, return an empty DataFrame with the schema of ``like``, or raise
        ``FileNotFoundError`` if ``like`` is not given.
        """
        version = self._versions.latest(before)
        if version is not None:
            manifest = version.manifest
            return _merge_parts_by_key(
                self._scan(manifest, list(manifest["parts"])), manifest["key"]
            )
        if like is None:
            raise FileNotFoundError(f"No table has been written to {self._path}")
        return like.filter(F.lit(False))

    def _scan(self, manifest: dict, parts: Sequence[str]) -> list[DataFrame]:
        """Return one scan per part, or a single scan if the table is unkeyed and unpartitioned."""
        schema = StructType.fromJson(manifest["schema"])
        paths = [f"{self._path}/{part}" for part in parts]
        scan_separately = manifest["key"] or manifest.get("partition_by")
        path_groups = [[path] for path in paths] if scan_separately else [paths]
        scans = (
            self._spark.read.schema(schema).parquet(*group) for group in path_groups
        )
        return [scan.selectExpr(*map(quoted, schema.names)) for scan in scans]

    def _add_part(self, df: DataFrame, version: int | None, folder: str) -> dict:
        previous = self._versions.latest(version)
        part_sizes = previous.manifest["parts"] if previous else {}
        to_compact = _select_parts_to_compact(part_sizes)
        if to_compact:
            df = _merge_parts_by_key(
                [*self._scan(previous.manifest, to_compact), df], self._key
            )
        return self._write_part(
            df, {p: n for p, n in part_sizes.items() if p not in to_compact}, folder
        )

    def _write_part(
        self, df: DataFrame, retained_parts: Mapping[str, int], folder: str
    ) -> dict:
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        df.write.parquet(folder, partitionBy=self._partition_by or None)
        parts = {
            **retained_parts,
            folder.rpartition("/")[2]: Folder(self._spark, folder).size(),
        }
        layout = {"key": self._key, "partition_by": self._partition_by}
        return {"parts": parts, "schema": df.schema.jsonValue(), **layout}


def _select_parts_to_compact(part_sizes: Mapping[str, int]) -> list[str]:
    """Select the trailing parts to compact.

    Compaction starts at a part no larger than all later ones combined, so large parts are rarely
    rewritten.
    """
    parts = list(part_sizes)
    sizes = list(part_sizes.values())
    for start in range(len(parts) - PARTS_PER_COMPACTION + 1):
        if sizes[start] <= sum(sizes[start + 1 :]):
            return parts[start:]
    return []


def _merge_parts_by_key(parts: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Keep each key's rows from the latest part containing it. Assumes the first part is largest."""
    if not key or len(parts) == 1:
        return union_all(parts)
    indexed_parts = [part.withColumn("_part", F.lit(i)) for i, part in enumerate(parts)]
    latest_part_df = (
        union_all(indexed_parts[1:]).groupBy(*key).agg(F.max("_part").alias("_newest"))
    )
    joined_df = sparse_lookup_join(
        union_all(indexed_parts), latest_part_df, key, "left"
    )
    current_df = joined_df.filter(F.col("_part") == F.zeroifnull("_newest"))
    return current_df.selectExpr(*map(quoted, parts[0].columns))


class Outputs:
    """A job's output directory. Defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the table, model or subdirectory ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str, **layout: Sequence[str]) -> VersionedTable:
        """Return the ``VersionedTable`` called ``name``. Only writers need to pass ``layout``."""
        return VersionedTable(self.spark, self.path(name), **layout)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the table ``name``."""
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        self.table(name).replace(df)
        log.info("Wrote %s", self.path(name))
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        return run_concurrently(
            self.spark, (partial(self.write, *table) for table in tables.items())
        )

    def report(self, name: str, **metrics) -> None:
        """Log run metrics and save them under ``reports``."""
        log.info("%s: %s", name, metrics)
        VersionLog(self.spark, self.path(f"reports/{name}")).publish(lambda _: metrics)

    def reported(self, name: str) -> dict | None:
        """Return the latest metrics reported under ``name``, if any."""
        version = VersionLog(self.spark, self.path(f"reports/{name}")).latest()
        return version.manifest if version else None
