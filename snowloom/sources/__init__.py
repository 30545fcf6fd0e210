"""Sources and sinks: input tables, CSV files, output table directories and shared scratch space."""
