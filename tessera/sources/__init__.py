"""Readers and writers: files, relational databases and catalog tables."""
