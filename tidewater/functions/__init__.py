"""Column-level helpers: lenient numbers, clock and calendar arithmetic, text patterns."""
