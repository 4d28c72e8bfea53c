"""Readers for feeds and tables, and writers for tables and reports."""
