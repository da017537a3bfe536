"""Structured Streaming jobs over meter records, with restartable, exactly-once sinks."""
