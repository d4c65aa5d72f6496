"""Streaming queries that incrementally update stored tables.

Corrections can apply to twenty-year-old data, so there are no watermarks and late rows are never
dropped. The state needed for bar history is as large as the table itself, so it is kept in the
tables rather than in a state store. Every micro-batch is idempotent, which, together with the
stream's checkpoint, gives exactly-once results across restarts.
"""
