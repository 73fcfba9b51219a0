"""Evaluation metrics and diagnostics.

Scored DataFrames use the columns ``actual``, ``prediction`` and, for classifiers, ``probability``.
"""
