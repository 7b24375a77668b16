"""Factor model persistence, prediction and training."""
