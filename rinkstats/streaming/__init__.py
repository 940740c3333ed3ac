"""Structured Streaming jobs that update tables as documents arrive.

The jobs use no watermarks, because documents must be processed however late they arrive. Each job
checkpoints to the warehouse and its micro-batches are idempotent, so it can be stopped at any point
and resumes correctly on restart.
"""
