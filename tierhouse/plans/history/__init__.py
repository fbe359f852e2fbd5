"""Slowly changing dimensions: merges, full history builds, repairs, and point-in-time analysis."""
