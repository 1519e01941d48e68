"""Structured Streaming jobs that incrementally update staging, fact tables and live views.

Every job checkpoints its progress and writes idempotently, so it can be restarted at any point
without data loss or duplicates. Late-arriving rows are never dropped.
"""
