"""Generic table operators composed from DataFrame primitives."""
