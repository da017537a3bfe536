"""Named jobs of the panel: each takes a session and a folder of Parquet tables."""
