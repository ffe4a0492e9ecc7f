"""Traffic analytics implemented as DataFrame transformations."""
