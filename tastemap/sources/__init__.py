"""Readers for input files and tables, and crash-safe output writers."""
