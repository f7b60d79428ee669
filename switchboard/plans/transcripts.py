"""Views over the raw transcript files, without applying their data contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_distinct,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    transform,
    upper,
    when,
)

from switchboard.functions.json_values import (
    as_string,
    as_text,
    cast_integer,
    is_present,
)
from switchboard.functions.text import null_if_empty, remove_accents, trim
from switchboard.functions.times import parse_time
from switchboard.operators.components import connected_components
from switchboard.operators.joins import salted_join
from switchboard.operators.ranking import get_top_row_per_key
from switchboard.session import stage
from switchboard.sources.transcripts import (
    MESSAGES_FIELD,
    read_interactions,
    extract_message_texts,
)
from switchboard.workspace import Workspace


def transcript_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file into typed columns. Values that fail to cast become null and are counted in ``bad_values``."""
    text_fields = ("trace_id", "cloud_id", "client_dni")
    typed_columns = {
        "turns": cast_integer(col("turns")),
        "started_at": parse_time(as_text(col("started_at"))),
        "exported_at": parse_time(as_text(col("exported_at"))),
    }
    files = read_interactions(
        Workspace(spark, data_dir).landing,
        ", ".join(f"{name}:variant" for name in (*text_fields, *typed_columns)),
    )
    parsed_df = files.select(
        "file_key",
        *(as_text(col(name)).alias(name) for name in text_fields),
        *(column.alias(name) for name, column in typed_columns.items()),
        sum(is_present(col(name)).cast("int") for name in typed_columns).alias("given"),
    )
    return parsed_df.withColumns(
        {
            "bad_values": col("given")
            - sum(isnotnull(name).cast("int") for name in typed_columns),
            "duration_ms": expr(
                "(unix_micros(exported_at) - unix_micros(started_at)) div 1000"
            ),
        }
    ).drop("given")


def _build_text_struct(field: str, position: Column, value: Column) -> Column:
    return struct(
        lit(field).alias("field"),
        position.alias("position"),
        as_string(value).alias("text"),
    )


def transcript_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer names and messages: trim whitespace, remove accents and uppercase the names."""
    name_fields = ("client_name", "client_last_name")
    files = read_interactions(
        Workspace(spark, data_dir).landing,
        f"client_name:variant, client_last_name:variant, {MESSAGES_FIELD}",
    )
    name_structs = array(
        *(_build_text_struct(name, lit(0), col(name)) for name in name_fields)
    )
    message_structs = transform(
        "messages",
        lambda message, index: _build_text_struct(
            "content", index + 1, message["content"]
        ),
    )
    texts = files.select(
        "file_key", inline(flatten(array_compact(array(name_structs, message_structs))))
    )
    trimmed = trim("text")
    return (
        texts.where("text is not null")
        .withColumn(
            "clean_text",
            when(col("field") == "content", trimmed).otherwise(upper(trimmed)),
        )
        .withColumn("clean_text", remove_accents(col("clean_text")))
        .selectExpr(
            "file_key",
            "field",
            "position",
            "clean_text",
            "clean_text != text as changed",
        )
    )


def transcript_message_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the messages of each interaction's latest export into one row per turn, leaving the text unchanged."""
    files = read_interactions(
        Workspace(spark, data_dir).landing,
        f"trace_id:variant, exported_at:string, {MESSAGES_FIELD}",
    )
    exports = files.select(
        trim(as_string(col("trace_id"))).alias("trace_id"),
        parse_time(col("exported_at")).alias("exported_at"),
        "file_key",
        extract_message_texts().alias("messages"),
    ).where("trace_id != ''")
    latest_exports = get_top_row_per_key(
        exports, ["trace_id"], [("exported_at", True), ("file_key", False)]
    )
    turns = latest_exports.selectExpr(
        "trace_id", "file_key", "posexplode(messages) as (index, message)"
    ).where("message is not null")
    return turns.selectExpr(
        "trace_id",
        "index + 1 as turn_no",
        "file_key",
        "message.*",
        "length(message.content) as content_length",
    )


def linked_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files by customer contact: transfers share a trace id, and retries share a conversation id.

    Groups are the connected components of a graph in which each file is an edge between its trace and its
    conversation. This avoids generating file pairs, even when many files share a trace.
    """
    trace_id = null_if_empty(trim(as_string(col("trace_id"))))
    conversation_id = null_if_empty(lower(trim(as_string(col("cloud_id")))))
    files = stage(
        read_interactions(
            Workspace(spark, data_dir).landing, "trace_id:variant, cloud_id:variant"
        ).select(
            "file_key",
            concat(lit("t"), trace_id).alias("left"),
            concat(lit("c"), conversation_id).alias("right"),
        )
    )
    components = connected_components(files.select("left", "right").dropna())
    file_nodes = files.selectExpr(
        "*", "coalesce(left, right, concat('f', file_key)) as node"
    )
    joined_df = components.join_to(file_nodes, ["node"], "left")
    file_components = stage(
        joined_df.selectExpr(
            "file_key", "left", "right", "coalesce(component, node) as component"
        )
    )
    group_stats = file_components.groupBy("component").agg(
        F.min("file_key").alias("group_key"),
        count("*").alias("group_files"),
        count_distinct("left").alias("group_traces"),
        count_distinct("right").alias("group_conversations"),
    )
    return salted_join(
        file_components.select("file_key", "component"), group_stats, ["component"]
    ).drop("component")
