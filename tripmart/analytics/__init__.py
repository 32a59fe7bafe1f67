"""Analyses of customers, trips, demand, fares and the route network."""
