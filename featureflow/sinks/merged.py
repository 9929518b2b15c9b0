"""Event tables whose small files are merged while a stream goes on writing them.

Every micro-batch lands in a folder of its own.  A merge writes the partitions with several
files anew and then stores a small list that says where each partition's rows are; batches
after the last one in the list are read as they landed.  A reader takes the newest list, so it
sees every landed row once, whatever is being merged at the time.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from featureflow.sinks.tables import EVENT_PARTITIONS, rebalanced
from featureflow.sources.tables import child_dirs, create_text, data_files, exists, file_names, read_text, remove

FILE_BYTES = 256 << 20
_SET, _NO_VALUE = "fs_set", "__HIVE_DEFAULT_PARTITION__"


class MergedEventTable:
    """The event table at ``path`` with the columns of ``schema``, laid out by ``partition_cols``.

    One query writes it at a time.  Files that a merge replaced are removed at the next but one
    merge, if this object wrote them; by then no reader is expected to use them.  Those that
    earlier runs left are up to the storage's clean-up.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str] = EVENT_PARTITIONS):
        self.spark, self.path, self.parts = spark, path, list(partition_cols)
        self.schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
        self._own: set[str] = set()
        self._replaced: list[list[str]] = [[], []]

    def writer(self, stream: DataFrame, checkpoint: str, merge_every: int = 10) -> DataStreamWriter:
        """Append ``stream``, merging small files after every ``merge_every`` batches."""

        def write(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= self._list()["last"]:
                return  # merged before the query could note that it was done
            self._save(batch, f"batch-{batch_id:012d}")
            if (batch_id + 1) % merge_every == 0:
                self.merge()

        return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)

    def read(self) -> DataFrame:
        """Every row that has landed, once."""
        now = self._list()
        return self._rows([*self._batches(now), *(f"{name}/{part}" for part, name in now["parts"].items())])

    def merge(self) -> None:
        """Merge the partitions that batches have added files to since the last merge."""
        now = self._list()
        batches = self._batches(now)
        if not batches:
            return
        places, files, size = defaultdict(set), Counter(), Counter()
        for name in batches:
            for part, sizes in data_files(self.spark, f"{self.path}/rows/{name}").items():
                places[part].add(name)
                files[part] += len(sizes)
                size[part] += sum(sizes)
        written = Counter(now["written"]) + files
        for part in places.keys() & now["parts"].keys():
            old = now["parts"][part]
            sizes = data_files(self.spark, f"{self.path}/rows/{old}/{part}").get("", [])
            places[part].add(old)
            files[part] += len(sizes)
            size[part] += sum(sizes)
        # A partition with a single file is taken as it is.
        several = [part for part in places if files[part] > 1]
        target = f"merge-{uuid.uuid4().hex}"
        if several:
            old = [f"{name}/{part}" for part in several for name in places[part]]
            self._save(self._rows(old), target, {part: size[part] // FILE_BYTES for part in several if size[part] >= 2 * FILE_BYTES})
        parts = {part: next(iter(names)) if files[part] == 1 else f"{_SET}={target}" for part, names in places.items()}
        entry = {"last": int(batches[-1].rpartition("-")[2]), "parts": now["parts"] | parts, "written": written}
        create_text(self.spark, f"{self.path}/_merges/{entry['last']:012d}", json.dumps(entry))
        for folder in self._replaced.pop(0):
            remove(self.spark, folder)
        gone = [(part, name) for part in several for name in places[part] if name in self._own]
        self._replaced.append([f"{self.path}/rows/{name}/{part}" for part, name in gone])

    def summary(self, amount: str) -> DataFrame:
        """Per partition: rows, the sum of ``amount``, and how many files were written for it and are read now."""
        rows = self.read().select("*", F.input_file_name().alias("_file"))
        per_file = rows.groupBy(*self.parts, "_file").agg(F.count("*").alias("n"), F.sum(amount).alias("s"))
        found = per_file.groupBy(*self.parts).agg(
            F.sum("n").alias("row_count"), F.sum("s").alias("amount_sum"), F.count("*").alias("files_left")
        )
        return found.withColumn("part", self.part()).join(self.files_written(), "part").select(
            *self.parts, "row_count", "amount_sum", F.col("files").alias("files_written"), "files_left"
        )

    def files_written(self) -> DataFrame:
        """(part, files): how many files batches had written for each partition by the last merge."""
        return self.spark.createDataFrame(list(self._list()["written"].items()), "part string, files long")

    def part(self) -> F.Column:
        """The partition of a row as :meth:`files_written` names it."""
        names = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(_NO_VALUE))) for c in self.parts]
        return F.concat_ws("/", *names)

    def _list(self) -> dict:
        lists = file_names(self.spark, f"{self.path}/_merges")
        return json.loads(read_text(self.spark, f"{self.path}/_merges/{lists[-1]}")) if lists else {"last": -1, "parts": {}, "written": {}}

    def _batches(self, now: dict) -> list[str]:
        """Folders of complete batches that no merge has taken in."""
        found = [d for d in child_dirs(self.spark, f"{self.path}/rows") if d.startswith(f"{_SET}=batch-")]
        found = [d for d in found if int(d.rpartition("-")[2]) > now["last"]]
        return [d for d in found if exists(self.spark, f"{self.path}/rows/{d}/_SUCCESS")]

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField(_SET, T.StringType())])
        reader = self.spark.read.schema(stored).option("basePath", f"{self.path}/rows")
        return reader.parquet(*[f"{self.path}/rows/{f}" for f in folders]).select(*self.schema.names)

    def _save(self, rows: DataFrame, name: str, pieces: dict[str, int] | None = None) -> None:
        """Write one set of rows; ``pieces`` has the number of files of partitions that need more than one."""
        self._own.add(f"{_SET}={name}")
        if name.startswith("batch-"):
            dealt = rebalanced(rows, self.parts)
        else:
            many = F.create_map(*[F.lit(x) for item in pieces.items() for x in item]) if pieces else F.create_map().cast("map<string,int>")
            piece = F.pmod(F.xxhash64(*[c for c in self.schema.names if not isinstance(self.schema[c].dataType, T.MapType)]), F.coalesce(many[self.part()], F.lit(1)))
            dealt = rows.repartition(*self.parts, piece)
        dealt.write.mode("overwrite").partitionBy(*self.parts).parquet(f"{self.path}/rows/{_SET}={name}")
