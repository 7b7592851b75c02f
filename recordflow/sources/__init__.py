"""Declared schemas, table/stream readers, sinks and wire-format codecs."""
