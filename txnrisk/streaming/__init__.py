"""Streaming entry points.

Each job takes a topic, its outputs and a `progress` checkpoint directory, and returns a running `StreamJob`.
It consumes the topic until stopped or, with `drain=True`, until it has caught up. When restarted with the
same `progress`, it resumes from the checkpoint without losing or duplicating rows.
"""
