"""Readers and writers: typed tables, text exports, array files and prediction files."""
