"""Readers and writers: panel tables with declared schemas, household parts, text and CSV."""

from widetable.sources.tables import (
    TELECAST_LINES_SCHEMA,
    TUNINGS_SCHEMA,
    VIEWERS_SCHEMA,
    read_household_wide,
    read_telecast_lines,
    read_tunings,
    read_viewers,
    table_path,
)

__all__ = [
    "TELECAST_LINES_SCHEMA",
    "TUNINGS_SCHEMA",
    "VIEWERS_SCHEMA",
    "read_household_wide",
    "read_telecast_lines",
    "read_tunings",
    "read_viewers",
    "table_path",
]
