"""Streaming jobs that update their results incrementally as readings arrive.

Each job processes the files added since its last run with the same output directory, and returns the
stored result. An interrupted job resumes from its checkpoint without losing or duplicating rows.
"""
