"""Structured Streaming jobs for the update feeds and uploads.

Each job processes all available files and then stops. Rerunning it with the same ``output_dir``
resumes from its checkpoint. ``files_per_batch`` splits a backlog into several micro-batches.
Results are independent of file order and micro-batch boundaries.
"""
