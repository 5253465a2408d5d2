"""The user repost graph and iterative algorithms that run on it.

Every step is a join and an aggregation over edges. Neighbours are never collected into a list, so
the cost of a high-degree account is proportional to its edge count. Each iteration is checkpointed
to shared storage, which truncates lineage and limits recomputation after an executor failure to
the current step.
"""
