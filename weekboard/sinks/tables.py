"""Parquet output tables with atomic commits, so an interrupted or retried job can't corrupt them.

Each write goes to a new directory and is committed only once the ``_last`` marker points to it. Readers
never see partial writes, and a job can read the version it is replacing. A commit reads only that marker,
so its cost doesn't grow with the table's history. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from weekboard import storage
from weekboard.operators.joins import join_skewed
from weekboard.session import get_state_partition_count


class CommitLog:
    """A directory of numbered commits, each named ``<number>_<unique name>_<label>``."""

    def __init__(self, folder: str, name: str) -> None:
        self.location = storage.join(storage.to_absolute_location(folder), name)
        self._marker = storage.join(self.location, "_last")
        self._earlier_markers = storage.join(self.location, "_earlier")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return storage.exists(self._marker)

    def last(self) -> dict:
        """Return the latest commit's metadata, including ``name`` and ``label``, or ``{}`` if there is none."""
        return _read_commit_metadata(self._marker)

    def find(self, label: str) -> dict:
        """Return the metadata of the latest commit with this label, or ``{}`` if there is none."""
        last = self.last()
        return (
            last
            if last.get("label") == label
            else _read_commit_metadata(storage.join(self._earlier_markers, label))
        )

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return bool(self.find(label))

    def written_at(self) -> datetime | None:
        """Return the time of the latest commit, according to the file system's clock."""
        return storage.modified_at(self._marker)

    def commit(
        self, write_fn: Callable[[str], dict | None], label: str, **metadata: object
    ) -> str:
        """Run ``write_fn`` on a new directory, commit it with any returned metadata, and return its name."""
        last = self.last()
        version = last.get("number", 0) + 1
        name = f"{version:09d}_{storage.unique_name()}_{label}"
        metadata |= write_fn(storage.join(self.location, name)) or {}
        storage.make_folder(self._earlier_markers)
        if last:
            self._note(storage.join(self._earlier_markers, last["label"]), last)
        self._note(
            self._marker, {**metadata, "number": version, "name": name, "label": label}
        )
        return name

    def _note(self, marker: str, metadata: dict) -> None:
        storage.write_file_atomically(
            marker, [json.dumps(metadata).encode()], self.location, "application/json"
        )


def _read_commit_metadata(marker: str) -> dict:
    return json.loads(storage.read_bytes(marker)) if storage.exists(marker) else {}


class _ParquetCommits(CommitLog):
    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str = ""
    ) -> None:
        """``schema`` is used for reads until the table has its first commit."""
        super().__init__(folder, name)
        self._spark = spark
        self._empty_schema = schema

    def _write(self, df: DataFrame, label: str, **metadata: object) -> str:
        return self.commit(
            df.write.parquet, label, schema=df.schema.jsonValue(), **metadata
        )

    def _read(self, names: Iterable[str]) -> DataFrame:
        last = self.last()
        if not (last or self._empty_schema):
            raise FileNotFoundError(f"nothing has been written to {self.location}")
        schema = StructType.fromJson(last["schema"]) if last else self._empty_schema
        if paths := [storage.join(self.location, name) for name in names]:
            return self._spark.read.schema(schema).parquet(*paths)
        # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins against it.
        return self._spark.createDataFrame([], schema).limit(0)

    def _earlier_writes(self) -> list[str]:
        current_prefix = f"{self.last().get('number', 0):09d}"
        return [
            name
            for name in storage.list_folders(self.location)
            if name < current_prefix
        ]


class OverwriteTable(_ParquetCommits):
    """A table whose contents are fully replaced by each write."""

    def read(self) -> DataFrame:
        """Return the current rows. Also supports tables written as a ``BucketedTable``."""
        last = self.last()
        if "buckets" in last:
            return self._read(last["buckets"].values())
        return self._read([last["name"]] if last else [])

    def superseded(self) -> list[str]:
        """List the directories of older versions, which can be deleted once their readers have finished."""
        return [storage.join(self.location, name) for name in self._earlier_writes()]

    def replace(self, df: DataFrame, label: str = "full") -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._read([self._write(df, label)])

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
        label: str = "upsert",
    ) -> DataFrame:
        """Upsert ``df`` by key, rewriting the whole table, and return the updated table.

        ``replacing`` holds the keys to replace and defaults to the keys in ``df``; pass it if a key
        may end up with no rows. Use ``BucketedTable`` for large, frequently updated tables.
        """
        return self.replace(
            _upsert_rows(self.read(), df, key, replacing) if self.exists() else df,
            label,
        )


def _upsert_rows(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    replacing: DataFrame | None,
) -> DataFrame:
    replaced_keys = (
        (updates if replacing is None else replacing).select(*key).distinct()
    )
    return updates.unionByName(join_skewed(existing, replaced_keys, key, "left_anti"))


class BucketedTable(_ParquetCommits):
    """A bucketed table whose upserts read and rewrite only the buckets containing the affected keys."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str = "",
        *,
        by: str | Column,
        keep_versions: int | None = None,
    ) -> None:
        """``by`` is the name of a column to hash, or an expression that gives the bucket number.

        For hashed tables, ``get_state_partition_count`` in the first writer's session fixes the bucket count.
        With ``keep_versions``, this instance deletes the buckets it wrote once none of that many latest
        versions reference them. Buckets from earlier runs are only listed by ``superseded``.
        """
        super().__init__(spark, folder, name, schema)
        self._by, self._keep_versions = by, keep_versions
        self._own_buckets: set[str] = set()
        self._replaced: deque[set[str]] = deque()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows, pruned to the buckets that the rows of ``near`` map to, if given."""
        buckets = self.last().get("buckets", {})
        selected_buckets = (
            self._buckets_of(near) if buckets and near is not None else buckets
        )
        return self._read(
            folder for bucket, folder in buckets.items() if bucket in selected_buckets
        )

    def superseded(self) -> list[str]:
        """List the directories of replaced buckets, which can be deleted once their readers have finished."""
        current_paths = {
            storage.join(self.location, name)
            for name in self.last().get("buckets", {}).values()
        }
        commit_dirs = (
            storage.join(self.location, name) for name in self._earlier_writes()
        )
        bucket_paths = (
            storage.join(path, bucket)
            for path in commit_dirs
            for bucket in storage.list_folders(path)
        )
        return [path for path in bucket_paths if path not in current_paths]

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
        label: str = "upsert",
        **metadata: object,
    ) -> None:
        """Upsert ``df``, replacing the existing rows for the keys in ``replacing`` (default: the keys in ``df``).

        The key must determine the bucket. The keys are read twice, so they should already be materialized.
        """
        buckets, affected = self.last().get("buckets", {}), set()
        if buckets:
            affected = self._buckets_of(df if replacing is None else replacing) & set(
                buckets
            )
            df = _upsert_rows(
                self._read(buckets[bucket] for bucket in sorted(affected)),
                df,
                key,
                replacing,
            )
        unchanged = {
            bucket: folder
            for bucket, folder in buckets.items()
            if bucket not in affected
        }
        # Rebalancing keeps the file count per bucket low while splitting a hot key's bucket across tasks.
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )

        def write_buckets(location: str) -> dict:
            bucketed_df.write.partitionBy("bucket").parquet(location)
            commit_name = location.rpartition("/")[2]
            written = {
                bucket: storage.join(commit_name, bucket)
                for bucket in storage.list_folders(location)
            }
            if unchanged.keys() & written:
                raise ValueError("replacing must hold the keys of all new rows")
            self._own_buckets.update(written.values())
            return {"buckets": unchanged | written}

        self.commit(
            write_buckets,
            label,
            schema=df.schema.jsonValue(),
            hashed_into=self._hashed_into(),
            **metadata,
        )
        self._retire({buckets[bucket] for bucket in affected} & self._own_buckets)

    def _hashed_into(self) -> int:
        return self.last().get("hashed_into") or get_state_partition_count(self._spark)

    def _bucket(self) -> Column:
        return (
            pmod(xxhash64(self._by), self._hashed_into())
            if isinstance(self._by, str)
            else self._by
        )

    def _buckets_of(self, df: DataFrame) -> set[str]:
        return {
            f"bucket={bucket_id}"
            for (bucket_id,) in df.select(self._bucket()).distinct().collect()
        }

    def _retire(self, replaced_buckets: set[str]) -> None:
        self._own_buckets -= replaced_buckets
        if self._keep_versions:
            self._replaced.append(replaced_buckets)
            if len(self._replaced) >= self._keep_versions:
                for folder in self._replaced.popleft():
                    storage.remove_temp_folder(storage.join(self.location, folder))


class AppendOnlyTable(_ParquetCommits):
    """An append-only table whose writes are idempotent by label."""

    def read(self) -> DataFrame:
        """Return all committed rows."""
        last = self.last()
        markers_dir = self._earlier_markers
        markers = [
            storage.join(markers_dir, marker.base_name)
            for marker in storage.list_files(markers_dir)
        ]
        commits = [
            last,
            *storage.for_each_file(markers_dir, _read_commit_metadata, markers),
        ]
        return self._read(sorted({commit["name"] for commit in commits if commit}))

    def entry(self, label: str) -> DataFrame:
        """Return the rows that were appended with this label."""
        return self._read([self.find(label)["name"]])

    def append(self, df: DataFrame, label: str, **metadata: object) -> None:
        """Append ``df`` unless a commit with this label already exists."""
        if not self.has(label):
            self._write(df, label, **metadata)


class DatePartitionedTable(_ParquetCommits):
    """A table partitioned by ``run_date`` in which each write overwrites only the specified partitions."""

    def read(self) -> DataFrame:
        """Return each date's rows from the latest commit that overwrote that partition."""
        commit_by_date = self.last().get("owners", {})
        dfs = []
        for name in sorted(set(commit_by_date.values())):
            dates = [
                day
                for day, commit_name in commit_by_date.items()
                if commit_name == name
            ]
            dfs.append(self._read([name]).filter(col("run_date").isin(dates)))
        return reduce(DataFrame.unionByName, dfs) if dfs else self._read([])

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Overwrite the partitions for ``dates`` with ``df`` and return the rows read back from storage."""

        def write_partitions(location: str) -> dict:
            df.write.partitionBy("run_date").parquet(location, compression="zstd")
            commit_by_date = {
                day.isoformat(): location.rpartition("/")[2] for day in dates
            }
            return {"owners": self.last().get("owners", {}) | commit_by_date}

        return self._read(
            [self.commit(write_partitions, "dates", schema=df.schema.jsonValue())]
        )
