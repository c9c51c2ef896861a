"""Structured Streaming jobs that incrementally update tables as files arrive.

The jobs reuse the batch transformations in ``plans``. None uses a watermark, because reports and scorings must be
counted however late they arrive. Each job's checkpoint is stored under its target, so a rerun resumes from it.
"""
