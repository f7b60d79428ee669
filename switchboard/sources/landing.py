"""The landing zone, where every file source is read as rows of ``file_key``, ``landed_at`` and ``body``.

An input is resolved in this order:

1. the catalog table named by the session setting ``spark.switchboard.table.<name>``;
2. the Parquet table ``<name>.parquet`` in the data folder;
3. the raw files, under the data folder or under ``spark.switchboard.folder.<name>``.

If an event or a contract references a bucket that ``spark.switchboard.bucket.<bucket>`` maps to a folder, its files
are read from that folder instead.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, reduce
from itertools import batched
from operator import or_

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_replace,
    substr,
    substring_index,
    try_validate_utf8,
    url_decode,
    when,
)

from switchboard.functions.keys import day_folders
from switchboard.functions.literals import is_in
from switchboard.operators.frames import (
    constant_frame,
    empty_frame,
    get_shuffle_partitions,
    union_all,
)
from switchboard.operators.joins import LookupTable
from switchboard.storage import Location, escape_glob, join_path, get_task_file_system

_log = logging.getLogger(__name__)

BUCKET_SETTING = "spark.switchboard.bucket."
FILE_SCHEMA = "file_key string, landed_at timestamp, body string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FOLDER_OPTIONS = {
    "recursiveFileLookup": "true",
    # Downloaded file names often contain a timestamp, and Hadoop's local checksum layer rejects colons in names.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_DAY_FOLDER_DEPTH = 5
_UNSAFE_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)|\x00"
# Spark's file listing skips names that start with a dot, or with an underscore unless they contain '='.
_HIDDEN_NAME_PATTERN = r"/(\.|_[^/=]*(/|\Z))"
_HIDDEN_FOLDER_PATTERN = r"(\A|/)[._][^/]*/|\._COPYING_/"
_UNLISTED_SCHEMA = pa.schema({"file_key": pa.string(), "is_empty": pa.bool_()})
# Maximum number of key ranges used to push a folder filter down to a table scan.
_MAX_PUSHDOWN_RANGES = 32
# File bodies compress about 10x, and are far more expensive to parse than to read.
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_REPARTITION_FILE_BYTES = 64 << 20


@dataclass(frozen=True)
class FileSource:
    """A source of landed files, defined by its table name and the root folders of its keys."""

    name: str
    roots: tuple[str, ...]
    bucket: str | None = None
    """One of the landing zone's ``buckets``, if the files are stored there instead of the default location."""


CONVERSATION_FILES = FileSource("conversation_files", ("conversations_details",))
UNIT_FILES = FileSource("unit_files", ("management_unit_list",))
TRANSCRIPT_FILES = FileSource("transcript_files", ("providers",))
EVENT_FILES = FileSource("event_files", ("events",))
EVENT_BATCHES = FileSource("event_batches", ("batches",))
CSV_EXPORTS = FileSource("csv_exports", ("exports",))
REQUEST_FILES = FileSource("request_files", ("requests", "id_lists"))
CONFIG_FILES = FileSource("config_files", ("api", "contracts"))

CALL_SESSIONS = "call_sessions"
CALL_SEGMENTS = "call_segments"
QUEUE_CATALOG = "queue_catalog"


def get_small_file_partition_count(
    spark: SparkSession, path: str, min_bytes_per_task: int
) -> int:
    """Return the partition count for a small single-file table, otherwise read by one task; 1 for other tables."""
    size = Location(spark, path).file_size()
    if size is None or size > _MAX_REPARTITION_FILE_BYTES:
        return 1
    return max(
        1, min(spark.sparkContext.defaultParallelism, size // min_bytes_per_task)
    )


def _is_under_folders(folders: Collection[str]) -> Column:
    """Check whether ``file_key`` is under any of the equal-depth folders. Key ranges let Parquet skip row groups."""
    if not folders:
        return lit(False)
    key = col("file_key")
    sorted_folders = sorted(folders)
    # '0' sorts right after '/', so a folder's keys fall in the range ['<folder>/', '<folder>0').
    ranges = (
        (key >= chunk[0]) & (key < chunk[-1].removesuffix("/") + "0")
        for chunk in batched(
            sorted_folders, math.ceil(len(sorted_folders) / _MAX_PUSHDOWN_RANGES)
        )
    )
    key_folder = concat(
        substring_index(key, "/", sorted_folders[0].count("/")), lit("/")
    )
    return reduce(or_, ranges) & is_in(key_folder, sorted_folders)


def _find_unlisted_files(
    base_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base = get_task_file_system(base_uri)
    for start in (start for batch in batches for start in batch["start"].to_pylist()):
        root = fs.get_file_info(f"{base}/{start}")
        file_infos = (
            [root]
            if root.is_file
            else fs.get_file_info(FileSelector(root.path, recursive=True))
        )
        file_sizes = (
            (info.path.removeprefix(f"{base}/"), info.size)
            for info in file_infos
            if info.is_file
        )
        unlisted = {
            key: size == 0
            for key, size in file_sizes
            if size == 0 or re.search(_HIDDEN_NAME_PATTERN, key)
        }
        yield pa.record_batch(
            [list(unlisted), list(unlisted.values())], _UNLISTED_SCHEMA
        )


def _read_named_files(
    base_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read files by key, skipping missing files and those that Spark's reader ignores even with an explicit path."""
    for batch in batches:
        fs, base = get_task_file_system(base_uri)
        for key in batch["file_key"].to_pylist():
            info = fs.get_file_info(f"{base}/{key}")
            is_hidden = re.search(
                _HIDDEN_NAME_PATTERN, f"/{info.base_name}"
            ) or key.endswith("._COPYING_")
            if info.is_file and info.size and not is_hidden:
                with fs.open_input_stream(info.path, compression=None) as stream:
                    content = stream.read()
                yield pa.record_batch(
                    {
                        "file_key": [key],
                        "millis": [info.mtime_ns // 10**6],
                        "content": [content],
                    }
                )


class LandingZone:
    """Read-only access to the inputs under one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir)

    @cached_property
    def buckets(self) -> dict[str, str]:
        """Mapping of bucket names to their configured folders."""
        settings = self._spark.conf.getAll
        return {
            key.removeprefix(BUCKET_SETTING): settings[key]
            for key in settings
            if key.startswith(BUCKET_SETTING)
        }

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        if catalog_table := self._setting("table", name):
            return self._spark.table(catalog_table)
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(escape_glob(self._table_path(name)))

    def has_table(self, name: str) -> bool:
        return (
            bool(self._setting("table", name))
            or Location(self._spark, self._table_path(name)).exists()
        )

    def files(
        self, source: FileSource, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Read the source's files, optionally restricted to a subset of its ``day_folders``."""
        if not self._is_table(source):
            return self._folder_files(
                source, None if folders is None else map(escape_glob, folders)
            )
        df = (
            self._file_table(source)
            if folders is None
            else self._file_table(source).where(_is_under_folders(folders))
        )
        if self._setting("table", source.name):
            return df
        num_partitions = get_small_file_partition_count(
            self._spark, self._table_path(source.name), _MIN_BYTES_PER_TASK
        )
        return df.repartition(num_partitions, "file_key") if num_partitions > 1 else df

    def day_folders(self, source: FileSource, days: Collection[date]) -> list[str]:
        """List existing ``<root>/org_id=N/year=Y/month=M/day=D/`` folders for ``days`` without reading file bodies."""
        (root,), date_paths = source.roots, sorted(set(map(day_folders, days)))
        if not self._is_table(source):
            paths = self._matches(
                source, (f"{root}/org_id=*/{day}" for day in date_paths)
            )
            return [
                f"{'/'.join(path.split('/')[-_DAY_FOLDER_DEPTH:])}/" for path in paths
            ]
        key = col("file_key")
        folder = substring_index("file_key", "/", _DAY_FOLDER_DEPTH)
        predicate = key.startswith(f"{root}/org_id=") & is_in(
            substring_index(folder, "/", -3), date_paths
        )
        return [
            f"{path}/"
            for (path,) in self._file_table(source)
            .where(predicate)
            .select(folder)
            .distinct()
            .collect()
        ]

    def named_files(self, source: FileSource, keys: LookupTable) -> DataFrame:
        """Read the files whose ``file_key`` is in ``keys``. A large key set may return a few false positives.

        If the key set is measured to be small, raw files are opened by name, which is much cheaper than listing the
        folders. A larger key set is never collected, and filters a folder scan instead. A key of the form
        ``<bucket>://<key>`` refers to a file in one of the ``buckets``.
        """
        bucket_dfs = (
            self._named_in_bucket(replace(source, bucket=bucket), keys)
            for bucket in self.buckets
        )
        return union_all([self._named_files(source, keys), *bucket_dfs])

    def _named_in_bucket(self, source: FileSource, keys: LookupTable) -> DataFrame:
        key = col("file_key")
        scheme = lit(f"{source.bucket}://")
        bucket_keys = keys.select(
            when(key.startswith(scheme), substr(key, length(scheme) + 1)).alias(
                "file_key"
            )
        )
        return self._named_files(source, bucket_keys).withColumn(
            "file_key", concat(scheme, key)
        )

    def _named_files(self, source: FileSource, keys: LookupTable) -> DataFrame:
        if self._is_table(source):
            return keys.prefilter(self.files(source))
        safe_df = keys.rows.where(~col("file_key").rlike(_UNSAFE_PATH_PATTERN))
        valid_df = (
            safe_df
            if source.bucket
            else safe_df.where(substring_index("file_key", "/", 1).isin(*source.roots))
        )
        # Tasks directly read the files Spark cannot: globs cannot contain colons, and scans skip hidden folders.
        if keys.is_small:
            is_direct_read = col("file_key").contains(":")
            patterns = [
                escape_glob(key)
                for (key,) in valid_df.where(~is_direct_read).distinct().collect()
            ]
        else:
            is_direct_read = col("file_key").rlike(_HIDDEN_FOLDER_PATTERN)
            patterns = [""] if source.bucket else None
        df = keys.prefilter(self._folder_files(source, patterns).where(~is_direct_read))
        direct_keys_df = valid_df.where(is_direct_read)
        return (
            df
            if direct_keys_df.isEmpty()
            else df.unionByName(self._opened_in_tasks(source, direct_keys_df))
        )

    def _opened_in_tasks(self, source: FileSource, keys_df: DataFrame) -> DataFrame:
        base_uri = Location(self._spark, self._folder(source)).uri()
        repartitioned_df = keys_df.distinct().repartition(
            get_shuffle_partitions(keys_df)
        )
        schema = "file_key string, millis bigint, content binary"
        return repartitioned_df.mapInArrow(
            lambda batches: _read_named_files(base_uri, batches), schema
        ).selectExpr(
            "file_key",
            "timestamp_millis(millis) as landed_at",
            "try_validate_utf8(cast(content as string)) as body",
        )

    def unlisted_files(self, source: FileSource) -> DataFrame:
        """Return ``file_key`` and ``is_empty`` for raw files that Spark skips because they are empty or hidden."""
        schema = "file_key string, is_empty boolean"
        if self._is_table(source):
            return empty_frame(self._spark, schema)
        base_uri = Location(self._spark, self._folder(source)).uri()
        child_paths = self._matches(source, (f"{root}/*" for root in source.roots))
        start_paths = [
            {"start": "/".join(path.split("/")[-2:])} for path in child_paths
        ]
        paths_df = constant_frame(self._spark, start_paths, "start string")
        return paths_df.mapInArrow(
            lambda batches: _find_unlisted_files(base_uri, batches), schema
        )

    def table_stream(self, name: str, schema: str) -> DataFrame:
        """Stream the table's rows as its files arrive."""
        if catalog_table := self._setting("table", name):
            return self._stream_reader().table(catalog_table)
        path = self._table_path(name)
        if Location(self._spark, path).is_folder():
            pattern = escape_glob(path)
        else:
            # A streaming file source accepts a folder or a glob, but not the literal path of a single file.
            pattern = join_path(escape_glob(self._data_dir), f"{{{name}.parquet}}")
        return self._stream_reader().schema(schema).parquet(pattern)

    def file_stream(self, source: FileSource) -> DataFrame:
        """Stream the source's files as they land, reading each file once."""
        if self._is_table(source):
            return self.table_stream(source.name, FILE_SCHEMA)
        reader = self._stream_reader().format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return self._as_file_rows(
            reader.load(self._roots_pattern(source), **_FOLDER_OPTIONS), source
        )

    def _setting(self, kind: str, name: str) -> str | None:
        return self._spark.conf.get(f"spark.switchboard.{kind}.{name}", None)

    def _table_path(self, name: str) -> str:
        return join_path(self._data_dir, f"{name}.parquet")

    def _is_table(self, source: FileSource) -> bool:
        return source.bucket is None and self.has_table(source.name)

    def _file_table(self, source: FileSource) -> DataFrame:
        return self.table(source.name, FILE_SCHEMA).select(
            "file_key", "landed_at", "body"
        )

    def _stream_reader(self):
        # By default, a streaming file source ignores files more than a week older than the latest file.
        batch_bytes = self._setting("stream", "maxBytesPerTrigger") or str(64 << 30)
        return self._spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=batch_bytes
        )

    def _folder(self, source: FileSource) -> str:
        folder = (
            self.buckets[source.bucket]
            if source.bucket
            else self._setting("folder", source.name)
        )
        return Location(self._spark, folder or self._data_dir).qualified()

    def _roots_pattern(self, source: FileSource) -> str:
        return join_path(
            escape_glob(self._folder(source)), "{" + ",".join(source.roots) + "}"
        )

    def _matches(self, source: FileSource, patterns: Iterable[str]) -> list[str]:
        folder = self._folder(source)
        if not Location(self._spark, folder).exists():
            raise FileNotFoundError(folder)
        locations = (
            Location(self._spark, join_path(escape_glob(folder), pattern))
            for pattern in patterns
        )
        return [path for location in locations for path in location.matches()]

    def _folder_files(
        self, source: FileSource, patterns: Iterable[str] | None
    ) -> DataFrame:
        paths = [
            escape_glob(path)
            for path in self._matches(
                source, source.roots if patterns is None else patterns
            )
        ]
        if not paths:
            _log.warning("none of the wanted %s exists", source.name)
            return empty_frame(self._spark, FILE_SCHEMA)
        return self._as_file_rows(
            self._spark.read.load(paths, "binaryFile", **_FOLDER_OPTIONS), source
        )

    def _as_file_rows(self, binary_df: DataFrame, source: FileSource) -> DataFrame:
        # The key and timestamp come from file metadata, so filters on them prune files without opening them.
        encoded_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
        path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
        folder = re.sub(_SCHEME_AND_HOST, "", self._folder(source)).rstrip("/")
        return binary_df.select(
            substr(path, lit(len(folder) + 2)).alias("file_key"),
            col("_metadata.file_modification_time").alias("landed_at"),
            try_validate_utf8(col("content").cast("string")).alias("body"),
        )
