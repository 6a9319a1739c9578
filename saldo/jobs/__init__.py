"""Batch entry points that run plans, write to the warehouse and record audit events."""
