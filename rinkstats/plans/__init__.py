"""Batch jobs that keep the warehouse up to date.

Jobs are idempotent: every write is a keyed upsert, and progress is recorded last. A job that
fails at any point can safely be rerun.
"""
