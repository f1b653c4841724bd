"""Reading inputs and writing layer tables."""
