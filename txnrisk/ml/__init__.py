"""Feature encoding, class balancing, model training, scoring and explanation."""
