"""I/O for extract files, run folders, stored tables and scratch space."""
