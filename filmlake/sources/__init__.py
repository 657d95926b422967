"""Readers, writers and stores. Paths may be on any file system that Spark can access."""
