"""Readers and writers: keyed JSON, CSV text, files, JDBC and the store API."""
