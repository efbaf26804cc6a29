"""Structured Streaming jobs for the live feed and incoming text files.

Each job takes a streaming DataFrame and an output store, and returns a ``DataStreamWriter`` that
is ready to ``start()``. Feed messages are expected to be ordered by ``received_at``, then
``message_id``. Results are independent of micro-batch boundaries and restarts. Out-of-order
messages, however late, are still counted or quarantined, and duplicates are counted only once.
"""
