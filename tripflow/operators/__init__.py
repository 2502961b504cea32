"""DataFrame operators the models and reports are composed of."""
