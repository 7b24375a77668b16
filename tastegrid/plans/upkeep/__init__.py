"""Incremental updates of stored tables from an incoming batch.

Every job is idempotent and publishes each table atomically.
"""
