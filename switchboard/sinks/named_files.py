"""Write files with exact names from the executors, since Spark's built-in writers generate their own file names."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from switchboard.storage import Location, get_task_file_system


def _write_each(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = get_task_file_system(root_uri)
    parts = (
        part
        for batch in batches
        for part in zip(batch["key"].to_pylist(), batch["text"], strict=True)
    )
    for key, file_parts in groupby(parts, itemgetter(0)):
        if ".." in key.split("/"):
            raise ValueError(f"{key!r} would leave the output folder")
        path = f"{root}/{key}"
        temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(temp_path) as stream:
            for _, text in file_parts:
                stream.write(text.as_buffer())
        fs.move(temp_path, path)
    return iter(())


def write_files(parts: DataFrame, folder: str, key: Column) -> None:
    """Write one file per key at ``<folder>/<key>``, concatenating the ``text`` of its rows in ``part`` order.

    Parts are streamed, so a file does not have to fit in memory. Each file is written to a hidden temporary path
    and then moved into place, so readers never see a partial file and task retries are idempotent.
    """
    root_uri = Location(parts.sparkSession, folder).uri()
    sorted_parts = (
        parts.select(key.alias("key"), "part", "text")
        .repartition("key")
        .sortWithinPartitions("key", "part")
    )
    write_df = sorted_parts.drop("part").mapInArrow(
        lambda batches: _write_each(root_uri, batches), "key string"
    )
    write_df.write.format("noop").mode("append").save()
