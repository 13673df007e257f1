"""Structured Streaming jobs: bronze -> silver ingest, and continuously updated gold counts."""
