"""Structured Streaming jobs that keep tables up to date.

None of the jobs uses a watermark. Final data arrives years after the hours it revises, so late rows
must never be dropped. Without a watermark Spark's state store would grow without bound, so state is
kept in partitioned tables instead. Each micro-batch appends to those tables and recomputes only the
affected series.
"""
