"""Audit jobs that detect data quality issues the loads would otherwise let through silently."""
