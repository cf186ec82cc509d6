"""Structured Streaming jobs that incrementally update tables as deliveries land.

Rows can arrive months late or be future-dated, and none may be dropped, so a watermark could never evict
state. Each job therefore keeps its state in its own tables, where it can be pruned by month and does
not consume executor memory. Each table records its committed micro-batches, which gives the at-least-once
``foreachBatch`` exactly-once semantics.
"""
