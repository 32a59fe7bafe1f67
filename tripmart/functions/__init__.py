"""Column expressions shared by the warehouse, reports and analytics."""
