"""Skew-resistant operators that stay balanced when one asset has a large share of the rows."""
