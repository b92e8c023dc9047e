"""Iterative graph algorithms over accounts, repositories and forks.

Every step is a join or an aggregation, so a node's neighbours are never collected into one row. Each step's
result is checkpointed to shared storage, which truncates the lineage and lets a job survive executor loss.
"""
