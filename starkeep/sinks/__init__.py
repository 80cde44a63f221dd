"""Sinks: publish messages to a topic, keep keyed tables as a Parquet upsert
log, or merge them into a relational database over JDBC."""
