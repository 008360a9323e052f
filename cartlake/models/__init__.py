"""Models trained on the silver and gold tables."""
