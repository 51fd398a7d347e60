"""Batch jobs for loading, repairing and maintaining tables and archives."""
