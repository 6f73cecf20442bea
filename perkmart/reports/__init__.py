"""Marketing reports on campaigns, stores and baskets."""
