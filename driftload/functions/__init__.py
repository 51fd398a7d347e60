"""Expressions for JSON values, field paths and timestamps. All of them run in the JVM.

Operands are column names or SQL expression strings.
"""
