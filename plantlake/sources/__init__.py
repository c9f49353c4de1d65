"""Readers and writers for deliveries, API responses, versioned layers and CSV exports."""
