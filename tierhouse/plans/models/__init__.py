"""Models learned from the warehouse's tables. Each is trained and applied on Spark."""
