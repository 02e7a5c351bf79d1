"""blotter: turn messy public-safety records into a typed graph of entities and edges.

Dispatch calls, arrests, bookings, court cases and custody logs arrive as wide,
dirty text tables. The package cleans and standardises them with built-in Spark
expressions, gives every entity a repeatable identifier, merges all mentions of
an entity into one row, and writes entity and edge sets as ordinary Parquet
tables. Every job is a DataFrame plan, so it scales with the cluster.
"""

__all__ = ["session"]
