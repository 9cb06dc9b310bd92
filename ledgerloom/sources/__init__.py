"""I/O for landing files, versioned tables, exports and intermediate results."""
