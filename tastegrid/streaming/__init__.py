"""Structured Streaming versions of the batch jobs.

Each job stores its output and checkpoint under one directory. When restarted on that directory,
it resumes without losing or duplicating rows. No job uses a watermark, so late data is never
dropped, and only the retrained model depends on how the input is split into micro-batches.
"""
