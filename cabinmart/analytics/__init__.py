"""Marketplace growth reports for customers, routes, the fleet and the route network."""
