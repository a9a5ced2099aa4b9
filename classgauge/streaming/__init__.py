"""Structured Streaming jobs, which take the same arguments as the batch jobs.

Each run processes all available data and returns the stored result. Rerunning with the same
``output`` resumes from the last checkpoint. No job sets a watermark, so late rows are never dropped.
"""
