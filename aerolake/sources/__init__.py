"""Scans of the flight inputs and the writers of tables and exports."""
