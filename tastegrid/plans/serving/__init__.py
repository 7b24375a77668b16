"""Recommendation serving: batch request handling and precomputed lists for all users."""
