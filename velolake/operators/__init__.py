"""Reusable DataFrame operators: keyed first-row choice, bounded broadcast,
station resolution and journey location."""
