"""DataFrame -> DataFrame operators over the panel, features, models and requests."""
