"""Streaming jobs."""

from stowage.streaming.replica_export import (
    DailyExportWriter,
    read_stream_export,
    start_replica_export_stream,
)

__all__ = ["DailyExportWriter", "read_stream_export", "start_replica_export_stream"]
