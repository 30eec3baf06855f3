"""Readers and writers: raw tables, drifted and partitioned feeds, layers and landed folders."""
