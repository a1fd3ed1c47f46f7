"""Readers and writers: feed tables, delimited files, stored collections and snapshots."""
