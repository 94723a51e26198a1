"""Structured Streaming versions of the incremental jobs.

All three survive a stop and restart: progress lives in the query checkpoint, and every
batch writes its output so that replaying the batch after a failure gives the same state.
"""
