"""Structured Streaming jobs driven by the delivery-notice log.

Notices are read as a file stream. Each micro-batch is handled in ``foreachBatch`` with
writes keyed by the batch id (``.../batch_id=N`` replaced whole), so a batch replayed
after a crash rewrites exactly its own output: together with the stream checkpoint, a
restart neither skips nor repeats a file.
"""
