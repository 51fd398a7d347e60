"""Load JSON message feeds into tables with automatic schema evolution."""

__version__ = "0.1.0"
