"""Column expressions shared by the transforms, checks and reports."""
