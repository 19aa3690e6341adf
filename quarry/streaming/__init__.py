"""Structured Streaming jobs for hourly readings and daily means.

Results of update-mode queries go to a *versioned* folder: every micro-batch
replaces its own subfolder, so a retried batch leaves no duplicate, and
:func:`quarry.streaming.sinks.latest_rows` reads the newest row per key.
"""
