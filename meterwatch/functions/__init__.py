"""Column expressions and small NumPy routines that process one block of rows within a task."""
