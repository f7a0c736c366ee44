"""Column expressions shared by every job: parsing, naming and metrics."""
