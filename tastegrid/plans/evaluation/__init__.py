"""Model evaluation: rating prediction error, ranking quality and coverage."""
