"""Reusable DataFrame operators: schema adaptation, joins, top-k, graph components."""
