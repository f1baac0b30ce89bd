"""Reading the event log and stored reports, and writing reports back."""

from eventloom.sources.event_log import read_events, read_report, stream_events
from eventloom.sources.sinks import (
    replace_rows,
    upsert_report,
    write_partitioned,
    write_snapshot,
)

__all__ = ["read_events", "read_report", "stream_events", "replace_rows", "upsert_report",
           "write_partitioned", "write_snapshot"]
