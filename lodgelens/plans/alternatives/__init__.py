"""Search and recommendations for alternative listings."""
