"""Structured Streaming jobs that incrementally update stored tables as files and rows arrive.

Each job returns a `DataStreamWriter` that is fully configured except for its trigger. No job uses a watermark,
because rows can arrive weeks late and must never be dropped.
"""
