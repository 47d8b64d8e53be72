"""Graph algorithms over zones connected by routes and over chains of consecutive trips.

Each algorithm iterates a join and an aggregation until convergence, checkpointing its state to
shared storage between iterations.
"""
