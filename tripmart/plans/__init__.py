"""Warehouse build plans: staging loads, customer history, dimensions, facts and pipeline runs."""
