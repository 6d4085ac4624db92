"""Load business listings and reviews from JSON Lines into an SCD Type 2 dimension and a ratings mart."""
