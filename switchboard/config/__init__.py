"""Manually maintained configuration: flows, endpoints, servers and data contracts."""
