"""Streaming queries that keep the lake's tables up to date.

Corrections can arrive months late and must never be dropped, which rules out watermarks. State is
therefore kept in the tables themselves: each micro-batch runs the same merges as the batch jobs,
and no state accumulates on the executors.
"""
