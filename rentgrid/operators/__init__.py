"""Reusable DataFrame operators: aggregates, joins, relational helpers and type-2 history."""
