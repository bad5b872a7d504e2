"""Analytics on movies, reviews and deliveries, implemented as DataFrame transformations."""
