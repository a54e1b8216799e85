"""Structured Streaming versions of the pipeline stages for logs, pairs and answers.

Late data is always accepted, so there are no watermarks. Once all input is processed, each job's
table matches the batch result, regardless of micro-batch boundaries or restarts.
"""
