"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps every job's types stable even when a
folder holds files written by different tools, and lets Spark skip footer
inference on wide datasets.  Column selection and filters applied after
``read_table`` are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    "watch_sessions": (
        "event_id BIGINT, user_id STRING, show_name STRING, watch_duration_minutes DOUBLE, "
        "watch_date TIMESTAMP_NTZ, engagement_score DOUBLE, completion_rate DOUBLE, "
        "created_at TIMESTAMP_NTZ"
    ),
    "session_csv_rows": (
        "line_no BIGINT, source_file STRING, user_id STRING, show_name STRING, "
        "watch_duration_minutes STRING, watch_date STRING, platform STRING"
    ),
    "watch_events": (
        "msg_partition INT, msg_offset BIGINT, broker_time TIMESTAMP_NTZ, "
        "message_key STRING, message_value STRING"
    ),
    "show_catalog": (
        "show_name STRING, genre STRING, content_type STRING, platform STRING, "
        "episode_minutes INT, release_date DATE"
    ),
    "request_log": (
        "request_id BIGINT, request_time TIMESTAMP_NTZ, client_ip STRING, user_id STRING, "
        "method STRING, path STRING, status_code INT, response_time DOUBLE, "
        "user_agent STRING, referrer STRING"
    ),
    "playback_routes": (
        "route_id BIGINT, user_id STRING, site_code STRING, viewer_latitude DOUBLE, "
        "viewer_longitude DOUBLE, site_latitude DOUBLE, site_longitude DOUBLE"
    ),
    "access_log": (
        "access_id BIGINT, access_time TIMESTAMP_NTZ, user_id STRING, dataset_name STRING, "
        "access_type STRING, query STRING"
    ),
    "data_policies": (
        "policy_name STRING, dataset_name STRING, retention_days INT, "
        "encryption_required BOOLEAN, access_controls ARRAY<STRING>"
    ),
    "lineage_sources": (
        "source_id STRING, dataset_name STRING, name STRING, type STRING, location STRING, "
        "checksum STRING, schema_fields MAP<STRING, STRING>, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "lineage_steps": (
        "step_id STRING, dataset_name STRING, name STRING, type STRING, description STRING, "
        "input_sources ARRAY<STRING>, output_targets ARRAY<STRING>, "
        "parameters MAP<STRING, STRING>, executed_at TIMESTAMP_NTZ, duration_seconds DOUBLE, "
        "records_processed BIGINT, records_failed BIGINT"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    ddl = TABLE_SCHEMAS.get(name)
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(data_dir, name))
