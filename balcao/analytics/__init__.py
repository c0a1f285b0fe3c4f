"""Customer, product, market basket and competitor analytics."""
