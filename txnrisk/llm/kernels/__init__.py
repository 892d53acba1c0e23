"""NumPy routines that run inside tasks, on portions of bounded size."""
