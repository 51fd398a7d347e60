"""Idempotent sinks whose writes are safe to retry."""
