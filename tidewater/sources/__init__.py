"""Readers and writers with declared schemas; nothing is inferred unless asked for."""
