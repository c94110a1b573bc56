"""Column functions: zone-safe time arithmetic, percent changes and text."""
