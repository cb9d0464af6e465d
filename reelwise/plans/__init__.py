"""Batch jobs and reports. They take DataFrames, tables and topics, and do not depend on a directory layout."""
