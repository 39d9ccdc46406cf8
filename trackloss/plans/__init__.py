"""End-to-end builds composed from the operators, and the named jobs."""
