"""Buying advice: shopper recommendations, shortlists and the assistant's product mart."""
