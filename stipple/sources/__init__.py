"""Readers and writers for declared input tables, raw files and job outputs."""
