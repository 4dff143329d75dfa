"""Readers and schemas for the raw shop tables."""
