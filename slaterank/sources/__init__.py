"""Readers and writers for the click log, the catalogue and the answer file."""

from slaterank.sources.tables import (
    EVENT_LOG_SCHEMA,
    ITEM_METADATA_SCHEMA,
    SUBMISSION_SCHEMA,
    read_event_log,
    read_item_metadata,
    read_submission_template,
    read_table,
    write_csv,
    write_table,
)

__all__ = [
    "EVENT_LOG_SCHEMA",
    "ITEM_METADATA_SCHEMA",
    "SUBMISSION_SCHEMA",
    "read_event_log",
    "read_item_metadata",
    "read_submission_template",
    "read_table",
    "write_csv",
    "write_table",
]
