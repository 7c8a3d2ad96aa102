"""A Parquet table folder updated by partition-level copy-on-write.

Each commit writes only the partitions it touches into a new version folder
``v=000001/<col>=<value>/`` and then a small manifest ``_versions/000001.json``
naming those partitions, the batch it applied and the schema. A reader takes,
for every partition, the newest committed version that wrote it. A commit that
dies before its manifest is invisible, and nothing is ever deleted: old
versions stay readable until an operator removes them.

An upsert therefore rewrites the months a batch touches, not the whole table,
and a batch id recorded in the manifests makes re-applying a batch a no-op.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidecast.config import list_dir, read_file, write_file

MANIFESTS = "_versions"


#: Folder that Spark writes for a partition value that is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """Table at ``path`` partitioned by ``partition_col``, which ``derive`` computes from a row."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str,
                 derive: Callable[[], Column]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.col = partition_col
        self.derive = derive
        self._read: dict[str, dict] = {}

    def manifests(self) -> list[dict]:
        """All commits in order; each manifest is read once, as it never changes."""
        folder = f"{self.path}/{MANIFESTS}"
        names = [n for n in list_dir(self.spark, folder) if n.endswith(".json")]
        for n in names:
            if n not in self._read:
                self._read[n] = json.loads(read_file(self.spark, f"{folder}/{n}"))
        return [self._read[n] for n in names]

    def applied(self, batch_id: str) -> bool:
        return self.touched(batch_id) is not None

    def touched(self, batch_id: str) -> list[str] | None:
        """Partitions that a batch replaced; None when it was not applied."""
        return next((m["partitions"] for m in self.manifests() if m["batch_id"] == batch_id), None)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Names of the partitions that the rows of ``df`` belong to."""
        name = F.coalesce(self.derive().cast("string"), F.lit(NULL_PARTITION))
        return sorted(r[0] for r in df.select(name).distinct().collect())

    def read(self, partitions: list[str] | None = None) -> DataFrame | None:
        """Current rows (of the given partitions only, when named); None before any commit.

        A committed partition whose folder is gone is an error, raised by Spark's reader.
        """
        live: dict[str, int] = {}
        done = self.manifests()
        if not done:
            return None
        for m in done:
            replaced = list(live) if m["full"] else m["partitions"]
            live = {p: v for p, v in live.items() if p not in set(replaced)}
            live |= dict.fromkeys(m["written"], m["version"])
        schema = StructType.fromJson(json.loads(done[-1]["schema"]))
        wanted = sorted(p for p in live if partitions is None or p in set(partitions))
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/v={live[p]:06d}/{self.col}={p}" for p in wanted]
        )

    def commit(self, df: DataFrame, partitions: list[str] | None = None,
               batch_id: str | None = None, gathered: bool = False) -> int:
        """Write ``df`` as the new content of ``partitions`` (all of them when None).

        Rows are gathered by partition before the write, in tasks of even size, so that the number
        of files follows the size of a partition. Rows that are ``gathered`` already are written as they lie.
        """
        folders = [n for n in list_dir(self.spark, self.path) if n.startswith("v=")]
        version = max((int(n[2:]) for n in folders), default=0) + 1
        folder = f"{self.path}/v={version:06d}"
        staged = df.withColumn(self.col, self.derive().cast("string"))
        if not gathered:
            staged = staged.hint("rebalance", F.col(self.col))
        staged.write.partitionBy(self.col).option("compression", "zstd").parquet(folder)
        prefix = f"{self.col}="
        written = [n[len(prefix):] for n in list_dir(self.spark, folder) if n.startswith(prefix)]
        manifest = {
            "version": version,
            "batch_id": batch_id,
            "full": partitions is None,
            "partitions": written if partitions is None else list(partitions),
            "written": written,
            "schema": df.schema.json(),
        }
        write_file(self.spark, f"{self.path}/{MANIFESTS}/{version:06d}.json", json.dumps(manifest).encode())
        return version


def month_of(col: str) -> Callable[[], Column]:
    return lambda: F.trunc(F.col(col), "month")
