"""Assignment of listings to neighbourhoods, and evaluation against ground-truth labels."""
