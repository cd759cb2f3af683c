"""Skew-resistant query patterns that stay balanced when a single key holds a large share of the rows."""
