"""Pure Python reference implementations of the named queries, processing one record and one window at a time."""
