"""Relational building blocks: filters, joins, aggregates and data checks."""
