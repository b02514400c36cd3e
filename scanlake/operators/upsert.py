"""Keyed merges into stored tables, and the master table of exported findings.

The master holds one row per finding identity -- repository, source tool
(lower-cased), vulnerability id, location, package and installed version --
with its first and last sighting and the attributes of its latest sighting.
Every field of the state is a minimum, maximum or sum, so merging batches in
any order and grouping gives the same table, and re-merging a batch changes
only ``sightings``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanlake.operators.findings_reports import detected_instant
from scanlake.session import written

FINDING_KEY = ("repository", "source_tool", "vulnerability_id", "location", "package_name",
               "installed_version")
ATTRIBUTES = ("severity", "description", "cwe_id", "fixed_version")


def findings_state(rows: DataFrame) -> DataFrame:
    """Mergeable state of a batch of exported findings."""
    ts = detected_instant("detected_at")
    latest = F.struct(ts.alias("ts"), F.col("dataset_file"), *[F.col(a) for a in ATTRIBUTES])
    keyed = rows.select(
        "repository", F.lower("source_tool").alias("source_tool"), "vulnerability_id", "location",
        "package_name", "installed_version", ts.alias("ts"), latest.alias("latest"))
    return keyed.groupBy(*FINDING_KEY).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.max("latest").alias("latest"), F.count(F.lit(1)).alias("sightings"))


def combined_findings(states: DataFrame) -> DataFrame:
    """One state from several, such as a stored one and that of a new batch."""
    return states.groupBy(*FINDING_KEY).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.max("latest").alias("latest"), F.sum("sightings").cast("bigint").alias("sightings"))


def merge_findings_state(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge a batch of exported findings into an existing state."""
    return combined_findings(state.unionByName(findings_state(rows)))


def findings_master(state: DataFrame) -> DataFrame:
    """The master table's rows from a state."""
    return state.select(*FINDING_KEY, *[F.col(f"latest.{a}").alias(a) for a in ATTRIBUTES],
                        "first_seen", "last_seen", "sightings")


def findings_upsert(rows: DataFrame) -> DataFrame:
    """One master row per finding identity from all exported findings."""
    return findings_master(findings_state(rows))


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per key, split into parts by a hash of the key.

    ``combine`` reduces rows of the same key to one. A merge rewrites only the parts that hold
    keys of the batch. It writes them to a new folder and then adds one small file to
    ``versions``, which says where each part now lies. So readers see a merge whole or not at
    all, and a failed one changes nothing. Merges into one table must not run at the same time.
    Old files stay; parts that ``versions`` no longer points to can be removed.
    """

    folder: str
    key: tuple[str, ...]
    combine: Callable[[DataFrame], DataFrame]
    parts: int = 64

    def _versions(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.folder}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def part_folders(self, spark: SparkSession) -> dict[int, str]:
        """Where each non-empty part lies now."""
        versions = self._versions(spark)
        if versions is None:
            return {}
        last = versions.groupBy("part").agg(F.max(F.struct("version", "folder"))["folder"].alias("folder"))
        return {r.part: f"{self.folder}/{r.folder}/part={r.part}" for r in last.collect()}

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of these rows."""
        return [r.part for r in rows.select(self._part().alias("part")).distinct().collect()]

    def read(self, spark: SparkSession, schema: StructType, parts: Collection[int] | None = None) -> DataFrame:
        """The table's rows, or those of the given parts; none before the first merge."""
        folders = [f for p, f in self.part_folders(spark).items() if parts is None or p in parts]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge rows into the table and return it as it is then."""
        spark = batch.sparkSession
        batch = written(batch)
        touched = self.parts_of(batch)
        if touched:
            folders = self.part_folders(spark)
            stored = [folders[p] for p in touched if p in folders]
            rows = self.combine(batch.unionByName(spark.read.schema(batch.schema).parquet(*stored))) if stored else batch
            version, folder = self._next_version(spark), f"rows-{uuid.uuid4().hex[:12]}"
            rows.withColumn("part", self._part()).repartition(len(touched), "part").write.partitionBy("part").parquet(f"{self.folder}/{folder}")
            entries = spark.createDataFrame([(version, p, folder) for p in touched], "version long, part int, folder string")
            entries.coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")
        return self.read(spark, batch.schema)

    def _next_version(self, spark: SparkSession) -> int:
        versions = self._versions(spark)
        return 0 if versions is None else versions.agg(F.max("version")).first()[0] + 1


def findings_table(folder: str) -> KeyedTable:
    """The stored master table of findings; merge states from :func:`findings_state` into it."""
    return KeyedTable(folder, FINDING_KEY, combined_findings)
