"""Reusable DataFrame transformations that are independent of the retailer's table schemas."""
