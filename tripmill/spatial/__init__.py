"""Spatial analysis of trip origins and destinations: routes, areas, flows and proximity matching."""
