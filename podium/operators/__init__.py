"""Reusable DataFrame operators: cleaning delivered lines, grouping, ranking and top-k."""
