"""Readers and writers: raw source tables, log files, and the warehouse table store."""
