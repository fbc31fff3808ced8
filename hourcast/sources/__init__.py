"""Readers and writers for the tables and artifact formats that the jobs exchange."""
