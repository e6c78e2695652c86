"""Data sources and sinks: files, Kafka topics, stored tables and log replay."""
