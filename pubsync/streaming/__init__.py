"""Structured Streaming jobs that incrementally update tables as records, files and replies arrive.

Each ``track_*`` function takes any streaming DataFrame and returns a `StreamJob`. Each
``stream_*`` function replays a stored table through one of them and returns the final table.
Results are independent of arrival order, duplicate rows and micro-batch boundaries.
"""
