"""Data profiling and sampling for the data lake's tables and exports."""
