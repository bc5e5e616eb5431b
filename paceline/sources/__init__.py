"""Fixed-schema readers and writers: stored tables, landed feed, JSON, CSV and the table catalog."""
