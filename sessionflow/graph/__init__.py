"""Iterative graph algorithms implemented as joins and aggregations.

Each iteration is checkpointed to the shared scratch directory, which truncates lineage and lets a
job recover from executor loss without starting over.
"""
