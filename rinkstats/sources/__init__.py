"""File I/O for raw feeds, stored tables and exports."""
