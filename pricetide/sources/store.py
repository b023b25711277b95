"""An output folder whose tables change all at once or not at all.

Overwriting a Parquet folder in place loses the table if the job stops halfway. Here Spark
always writes to a new sub-folder, and a small commit file then says which sub-folders make up
each table. Readers follow the newest commit, so they never see half-written rows, and a job
can commit its progress together with its data.
"""

import json
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, when
from pyspark.sql.types import StructType

from pricetide.sources.filesystem import Folder

COMMITS_DIR = "_commits"
ROUTED = "routed"
PENDING_SUFFIX = " (pending)"
FOLDERS_BEFORE_COMPACTION = 128
PATCHES_BEFORE_COMPACTION = 16
MAX_PATCH_RATIO = 0.25
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# These CSV options let arbitrary text round-trip unchanged.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class _TableManifest:
    """A table's data locations. Rows in ``patches`` override those in ``folders`` by ``key``."""

    schema: dict
    file_format: str = "parquet"
    folders: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)


class TableStore:
    """Named tables in one folder, supporting a single writer process and concurrent readers.

    An instance deletes only files it wrote itself, ``grace_seconds`` after they are superseded,
    so in-flight reads can finish. ``unused_folders`` lists orphaned folders from earlier runs.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_seconds: float = 3600):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self._grace_seconds = grace_seconds
        self._turn = threading.Lock()
        self._in_transaction = ContextVar("in_transaction", default=False)
        self._load()

    def names(self) -> list[str]:
        return sorted(
            name for name in self._tables if not name.endswith(PENDING_SUFFIX)
        )

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        if name not in self._tables:
            raise FileNotFoundError(
                f"no table {name} in {self.folder.path}, only {self.names()}"
            )
        table = self._tables[name]
        base_df = self._scan(table, table.folders)
        if not table.patches:
            return base_df
        upserted_df = (
            self._newest_patches(table).filter(~col("_deleted")).select(base_df.columns)
        )
        if not table.folders:
            return upserted_df
        unchanged_df = base_df.join(
            self._scan(table, table.patches), table.key, "left_anti"
        )
        return upserted_df.unionByName(unchanged_df)

    def location(self, name: str) -> str:
        """Return the path of a single-folder table written by ``replace`` or ``route``."""
        table = self._tables[name]
        if table.patches or len(table.folders) != 1:
            raise ValueError(f"table {name} is not in a single folder")
        return self.folder.path_of(table.folders[0])

    def note(self, name: str, default=None):
        """Return a metadata value that a job committed along with its tables."""
        return self._notes.get(name, default)

    def set_note(self, name: str, value) -> None:
        with self.transaction():
            self._notes[name] = value

    def create_missing(self, schemas: Mapping[str, StructType]) -> None:
        """Create an empty table for each name that does not exist yet."""
        if missing := schemas.keys() - self._tables.keys():
            with self.transaction():
                self._tables.update(
                    {
                        name: _TableManifest(schemas[name].jsonValue())
                        for name in missing
                    }
                )

    def drop(self, name: str) -> None:
        """Drop the table if it exists."""
        with self.transaction():
            self._tables.pop(name, None)

    def publish_pending(self) -> None:
        """Atomically publish all pending tables and notes by stripping ``PENDING_SUFFIX``."""
        with self.transaction():
            for entries in (self._tables, self._notes):
                for name in [name for name in entries if name.endswith(PENDING_SUFFIX)]:
                    entries[name.removesuffix(PENDING_SUFFIX)] = entries.pop(name)

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        with self.transaction():
            output_dir = self._write(name, df, file_format, partition_by)
            self._tables[name] = _TableManifest(
                df.schema.jsonValue(), file_format, [output_dir]
            )
        return self.read(name)

    def replace_files(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Publish the files ``write_fn`` saves to a new folder, e.g. a model; see ``location``."""
        with self.transaction():
            output_dir = self.folder.reserve(name)
            write_fn(self.folder.path_of(output_dir))
            self._attach(name, StructType(), output_dir, keep_rows=False)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return only the new rows, read back from storage."""
        with self.transaction():
            output_dir = self._write(name, df)
            self._attach(name, df.schema, output_dir, keep_rows=True)
        return self._scan(self._tables[name], [output_dir])

    def route(
        self,
        df: DataFrame,
        target: Column,
        columns: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Write to multiple tables in a single pass over ``df``.

        ``target`` gives each row's destination table, and ``columns`` maps each table to its
        columns. Each task keeps one file open per table to avoid buffering and sorting its rows.
        """

        def nullify_if_unused(column: str) -> Column:
            tables = [name for name in columns if column in columns[name]]
            return when(target.isin(tables), col(column)).alias(column)

        all_columns = dict.fromkeys(chain.from_iterable(columns.values()))
        routed_df = df.select(
            *map(nullify_if_unused, all_columns), target.alias("table")
        )
        with self.transaction(), _concurrent_file_writers(
            df.sparkSession, len(columns)
        ):
            output_dir = self._write(ROUTED, routed_df, partition_by="table")
            for name, cols in columns.items():
                partition_dir = f"{output_dir}/table={name}"
                self.folder.ensure(partition_dir)
                self._attach(
                    name,
                    routed_df.select(*cols).schema,
                    partition_dir,
                    keep_rows=append,
                )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        delete_when: Column | None = None,
    ) -> DataFrame:
        """Insert, update or delete rows by a non-null key, and return only those rows as stored.

        Only the input rows are written, so the cost scales with batch size, not table size.
        """
        is_deleted = lit(False) if delete_when is None else delete_when
        with self.transaction():
            self.create_missing({name: df.schema})
            if len(self._tables[name].patches) >= PATCHES_BEFORE_COMPACTION:
                self._compact(name)
            table = self._tables[name]
            patch_df = df.withColumns(
                {"_patch": lit(len(table.patches)), "_deleted": is_deleted}
            )
            patch_dir = self._write(name, patch_df)
            self._tables[name] = replace(
                table, key=list(key), patches=[*table.patches, patch_dir]
            )
        return self._scan(table, [patch_dir])

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll them back on failure.

        Actions that the block passes to ``run_concurrently`` join the transaction. Other threads,
        such as a second stream on this store, block until it finishes.
        """
        if self._in_transaction.get():
            yield
            return
        with self._turn:
            previously_in_use = self._in_use()
            token = self._in_transaction.set(True)
            try:
                yield
                self._commit()
            except BaseException:
                self._load()
                raise
            finally:
                self._in_transaction.reset(token)
            self.folder.remove_created(
                previously_in_use | self._in_use(), self._grace_seconds
            )

    def unused_folders(self) -> list[str]:
        """List data folders that no current table references, for a retention job to expire."""
        parents = [ROUTED, *self._tables]
        found = {
            f"{parent}/{name}"
            for parent in parents
            for name in self.folder.names_in(parent)
        }
        return sorted(self.folder.path_of(name) for name in found - self._in_use())

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> str:
        output_dir = self.folder.reserve(name.removesuffix(PENDING_SUFFIX))
        writer = df.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
        writer.save(self.folder.path_of(output_dir), partitionBy=partition_by)
        return output_dir

    def _attach(
        self, name: str, schema: StructType, folder: str, keep_rows: bool
    ) -> None:
        """Add a folder to a table. Above the folder limit, compact the smaller half into one."""
        empty_manifest = _TableManifest(schema.jsonValue())
        table = self._tables.get(name, empty_manifest) if keep_rows else empty_manifest
        folders = [*table.folders, folder]
        if len(folders) > FOLDERS_BEFORE_COMPACTION:
            folders.sort(key=self.folder.size_of)
            half = len(folders) // 2
            folders[:half] = [self._write(name, self._scan(table, folders[:half]))]
        self._tables[name] = replace(table, folders=folders)

    def _scan(
        self, table: _TableManifest, folders: list[str], **extra_columns: str
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        for name, data_type in extra_columns.items():
            schema.add(name, data_type)
        paths = [self.folder.path_of(folder) for folder in folders]
        options = FORMAT_OPTIONS[table.file_format]
        return self.spark.read.load(paths, table.file_format, schema, **options)

    def _newest_patches(self, table: _TableManifest) -> DataFrame:
        patches_df = self._scan(
            table, table.patches, _patch="integer", _deleted="boolean"
        )
        if len(table.patches) == 1:
            return patches_df
        row_num = row_number().over(
            Window.partitionBy(table.key).orderBy(desc("_patch"))
        )
        return (
            patches_df.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")
        )

    def _compact(self, name: str) -> None:
        """Merge the patches into one, or rewrite the table once they reach ``MAX_PATCH_RATIO``."""
        table = self._tables[name]
        patch_bytes = sum(map(self.folder.size_of, table.patches))
        if patch_bytes >= MAX_PATCH_RATIO * sum(
            map(self.folder.size_of, table.folders)
        ):
            self.replace(name, self.read(name))
        else:
            merged_df = self._newest_patches(table).withColumn("_patch", lit(0))
            self._tables[name] = replace(table, patches=[self._write(name, merged_df)])

    def _in_use(self) -> set[str]:
        folders = [
            f for table in self._tables.values() for f in table.folders + table.patches
        ]
        return {_commit_path(self._version), *(f.split("/table=")[0] for f in folders)}

    def _newest_version(self) -> int:
        names = self.folder.names_in(COMMITS_DIR)
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )

    def _load(self) -> None:
        self._version = self._newest_version()
        state = {"tables": {}, "notes": {}}
        if self._version:
            state = json.loads(self.folder.read_text(_commit_path(self._version)))
        self._tables = {
            name: _TableManifest(**table) for name, table in state["tables"].items()
        }
        self._notes = state["notes"]

    def _commit(self) -> None:
        if self._newest_version() != self._version:
            raise RuntimeError(f"another writer has changed {self.folder.path}")
        tables = {name: asdict(table) for name, table in self._tables.items()}
        state = json.dumps({"tables": tables, "notes": self._notes})
        self.folder.publish_text(_commit_path(self._version + 1), state)
        self._version += 1


@contextmanager
def _concurrent_file_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily allow ``count`` concurrent writers per task, unless the session sets a limit."""
    if spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is not None:
        yield
        return
    # Add one because Spark falls back to sort-based writes as soon as the limit is reached.
    spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, count + 1)
    try:
        yield
    finally:
        spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)


def _commit_path(version: int) -> str:
    return f"{COMMITS_DIR}/{version:012d}.json"
