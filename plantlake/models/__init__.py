"""Learned and heuristic models for maintenance, alert response and planning."""
