"""Training jobs: fit, tune, evaluate, refresh and publish models."""
