"""Batch jobs that read input paths, compose operators, write and verify output, and publish reports.

Jobs overwrite their own previous output, so they are safe to rerun. Errors propagate to the caller.
"""
