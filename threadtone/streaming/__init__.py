"""Structured Streaming jobs that update tables incrementally as files arrive.

Every job takes a streaming DataFrame and an output folder for its tables and checkpoint. When
restarted with the same folder, it resumes without losing or duplicating rows. With a trigger
``interval`` such as ``"1 minute"`` it keeps running; without one it processes all available data
and stops.

No watermarks are used, so late-arriving comments are never dropped.
"""
