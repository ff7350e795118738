"""DataFrame -> DataFrame operators: cleaning, ranking, profiles, metrics, encoding, models."""
