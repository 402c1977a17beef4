"""Tables that are updated incrementally, without reprocessing earlier input.

Each is stored in a catalog database and exposes ``merge(batch_id, raw_rows)`` and ``read()``. Merges are
idempotent per batch ID, and an interrupted merge is completed by retrying it. The same classes support
scheduled loads and, through :func:`tillhouse.streaming.arrivals.start_merge_stream`, streaming.
"""
