"""Readers and writers for landed archives, CSV files, warehouse tables and exports."""
