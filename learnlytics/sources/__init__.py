"""Readers with declared schemas for the platform's raw tables, and table writers."""

from learnlytics.sources.tables import SCHEMAS, read_table, read_tables, table_path
