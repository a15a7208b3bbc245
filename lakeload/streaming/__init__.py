"""Structured Streaming jobs for loading and monitoring.

Each job takes a streaming DataFrame and a single `location` for its outputs and checkpoint. When restarted
with the same location, it resumes without losing or duplicating input. No job uses a watermark, because
late-arriving data is expected and must still be processed.
"""
