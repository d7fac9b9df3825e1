"""Current-state and history tables built from landed changes."""
