"""Readers and writers: the given tables, raw station files, snapshots, the feed and the catalog."""
