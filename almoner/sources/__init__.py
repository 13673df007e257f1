"""Readers and writers: raw tables, landed files, silver and gold tables, JDBC."""
