"""Readers and writers: raw release tables, stored tables and dBASE files."""
