"""Readers of the raw inputs and the warehouse's partitioned stage tables."""
