"""Structured Streaming jobs: file-stream sources, running and windowed
counts, arrival stamps, and a keyed latest-row merge.

Every stream runs with a checkpoint folder, so a restart resumes from the last
committed micro-batch without losing or recounting input; every result table
is republished whole after each micro-batch.
"""
