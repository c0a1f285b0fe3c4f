"""Data sources: the retailer's exports and change feeds, and the lookup table of Brazilian states."""
