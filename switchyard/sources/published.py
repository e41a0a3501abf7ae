"""A store whose readers always see one complete version of all tables.

Every change writes new folders beside the old ones, and last of all one small version file that
lists the folders of each table. Readers open the newest version file, so they see everything that a
change made or nothing of it; a run that stops halfway leaves folders that no version lists, and can
simply be started again. Versions opened before a change stay readable.

The call table is kept by call month, so that a change to some calls writes only their months:

    versions/000000007.json
    cdr_records/version=<change>/call_month=2026-03/...
    call_keys/version=<change>/call_month=2026-03/...
    staff/version=<change>/...

The keys by which calls are stored once are also kept by themselves, in buckets. A load deals its own
keys to the same buckets and compares them there, so it neither reads nor shuffles the calls.

One run at a time may change a store; of two that started from the same version, the second fails.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.sources.layout import MONTH_COLUMN, by_month
from switchyard.sources.tables import CDR_COLUMNS, CDR_SCHEMA, CallStore, table_path

CALLS = "cdr_records"
KEYS = "call_keys"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for calls without a date


def file_system(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, in order; none if it doesn't exist."""
    files, path = file_system(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


class PublishedStore(CallStore):
    """The newest version of a store at the time of opening. All reports take it like any store.

    key_buckets: into how many buckets the keys of its calls are dealt, set for good when a store
    begins. One for every 10 million calls expected keeps each within a task.
    """

    def __init__(self, spark: SparkSession, base_dir: str, key_buckets: int = 8):
        super().__init__(spark, base_dir.rstrip("/"))
        versions = [name for name in names_in(spark, f"{self.base_dir}/versions") if name.endswith(".json")]
        self.number, self.folders, self.key_buckets = 0, {}, key_buckets
        self.progress: dict[str, int] = {}  # the last batch taken in from each stream
        if versions:
            text = spark.read.text(f"{self.base_dir}/versions/{versions[-1]}", wholetext=True).first()[0]
            self.number, version = int(versions[-1].removesuffix(".json")), json.loads(text)
            self.folders, self.key_buckets, self.progress = version["folders"], version["key_buckets"], version["progress"]

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            folders = self.folders.get(name, [])
            if folders:
                reader = self.spark.read
                if name == CALLS:
                    reader = reader.option("basePath", f"{self.base_dir}/{name}")
                self._cache[name] = reader.parquet(*(self._full(folder) for folder in folders)).drop("version")
            elif name == CALLS:
                self._cache[name] = self.spark.createDataFrame([], f"{CDR_SCHEMA}, {MONTH_COLUMN} string")
            else:
                raise AttributeError(f"the store has no table {name}")
        return self._cache[name]

    def call_keys(self) -> DataFrame:
        """The dedup_key of every stored call, in buckets."""
        listed = [folder.removeprefix(f"{CALLS}/") for folder in self.folders.get(CALLS, [])]
        month = F.coalesce(F.col(MONTH_COLUMN), F.lit(NO_MONTH))
        folder = F.concat(F.lit("version="), "version", F.lit(f"/{MONTH_COLUMN}="), month)
        return self.spark.table(self._key_table()).where(folder.isin(listed)).select("dedup_key")

    def _key_table(self) -> str:
        """The session's name for the table of keys, which only a catalog knows to be bucketed."""
        place = f"{self.base_dir}/{KEYS}"
        name = f"{KEYS}_{hashlib.sha256(place.encode()).hexdigest()[:16]}"
        files, folder = file_system(self.spark, place)
        files.mkdirs(folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (dedup_key STRING, version STRING, {MONTH_COLUMN} STRING) USING parquet "
            f"PARTITIONED BY (version, {MONTH_COLUMN}) CLUSTERED BY (dedup_key) INTO {self.key_buckets} BUCKETS "
            f"LOCATION '{place}'"
        )
        self.spark.catalog.recoverPartitions(name)
        return name

    def _full(self, folder: str) -> str:
        return folder if folder.startswith("/") or "://" in folder else f"{self.base_dir}/{folder}"


class Change:
    """New contents of some tables of a store, which readers see together after publish()."""

    def __init__(self, store: PublishedStore):
        self.store = store
        self.folders = {name: list(folders) for name, folders in store.folders.items()}
        self.progress = dict(store.progress)

    def _write(self, name: str, rows: DataFrame, dealt: bool = False) -> list[str]:
        """Write rows to a new folder and return the folders to list: one, or one for each month.

        dealt: the rows are read from monthly folders, so they needn't be dealt to months again."""
        version = uuid.uuid4().hex
        folder = f"{name}/version={version}"
        path = f"{self.store.base_dir}/{folder}"
        if name != CALLS:
            rows.write.parquet(path)
            return [folder]
        by_month(rows.select(*CDR_COLUMNS), dealt).write.partitionBy(MONTH_COLUMN).parquet(path)
        months = [name for name in names_in(self.store.spark, path) if name.startswith(f"{MONTH_COLUMN}=")]
        if months:
            written = self.store.spark.read.parquet(path)
            keys = written.select("dedup_key", F.lit(version).alias("version"), MONTH_COLUMN)
            keys.repartition(self.store.key_buckets, "dedup_key").write.insertInto(self.store._key_table())
        return [f"{folder}/{month}" for month in months]

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table, which may be new; a known one keeps its columns and types."""
        if name in self.store.folders:
            fields = [field for field in self.store.table(name).schema if field.name != MONTH_COLUMN]
            rows = rows.select(*(F.col(field.name).cast(field.dataType) for field in fields))
        self.folders[name] = self.folders.get(name, []) + self._write(name, rows)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Give a table new rows."""
        self.folders[name] = self._write(name, rows)

    def replace_months(self, rows: DataFrame, months: list[str | None], dealt: bool = False) -> None:
        """Give some months of the call table new rows. Of rows, only those months are read and written.

        dealt: the rows are stored calls as they were read, filtered or with other values, but not shuffled."""
        month = F.coalesce(F.col(MONTH_COLUMN), F.lit(NO_MONTH))
        names = [NO_MONTH if m is None else m for m in months]
        ends = tuple(f"/{MONTH_COLUMN}={name}" for name in names)
        kept = [folder for folder in self.folders.get(CALLS, []) if not folder.endswith(ends)]
        self.folders[CALLS] = kept + (self._write(CALLS, rows.where(month.isin(names)), dealt) if names else [])

    def publish(self) -> PublishedStore:
        """Make the change visible and return the store with it."""
        folder, number = f"{self.store.base_dir}/versions", self.store.number + 1
        files, final = file_system(self.store.spark, f"{folder}/{number:09d}.json")
        _, unfinished = file_system(self.store.spark, f"{folder}/{uuid.uuid4().hex}.part")
        out = files.create(unfinished)
        version = {"key_buckets": self.store.key_buckets, "progress": self.progress, "folders": self.folders}
        out.write(bytearray(json.dumps(version, indent=1).encode()))
        out.close()
        if files.exists(final) or not files.rename(unfinished, final):
            raise RuntimeError(f"version {number} of {self.store.base_dir} was published by another run")
        return PublishedStore(self.store.spark, self.store.base_dir)


def publish_tables(source: CallStore, base_dir: str, names: list[str], key_buckets: int | None = None) -> PublishedStore:
    """Begin a published store with tables of a plain one.

    The calls are copied into monthly folders; other tables are read where they lie until a change
    replaces them. By default there are buckets for the keys of four times as many calls.
    """
    if key_buckets is None:
        key_buckets = max(8, source.cdr_records.count() // 2_500_000) if CALLS in names else 8
    change = Change(PublishedStore(source.spark, base_dir, key_buckets))
    for name in names:
        if name == CALLS:
            change.replace(name, source.cdr_records)
        else:
            change.folders[name] = [table_path(source.base_dir, name)]
    return change.publish()
