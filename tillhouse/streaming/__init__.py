"""Structured Streaming versions of the load jobs.

Most of these jobs must accept arbitrarily late data, so a watermark could never evict their state.
They keep state in the stored tables instead, and merge each micro-batch into the affected part of a table.
Every job resumes from its checkpoint, and a batch replayed after a failure is applied exactly once.
"""
