"""DataFrame operators: features, cleaning, scaling, sampling, metrics, profiles."""
