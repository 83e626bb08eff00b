"""Structured Streaming: keep cleaned events, links, hourly counts and NEXT edges current."""

from millrace.streaming.event_stream import EVENT_LOG_SCHEMA, EventStreamStore, read_event_deliveries, run_event_stream

__all__ = ["EVENT_LOG_SCHEMA", "EventStreamStore", "read_event_deliveries", "run_event_stream"]
