"""Lookup of job functions by name for the tests."""

from tidemark.plans import ( ingest
                            )

RENAMED = {"current_shoppers": ingest.current_shoppers_table}
