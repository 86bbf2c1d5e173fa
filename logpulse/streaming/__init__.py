"""Structured Streaming jobs built from the batch operators.

Sources are file streams with declared schemas.  Sinks are either Spark's
exactly-once file sink (append-mode results) or `foreachBatch` writers whose
appends are keyed (stream_id, request_id, batch id), so a replayed
micro-batch after a restart adds nothing.
"""
