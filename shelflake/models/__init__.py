"""Models trained on the listings. Training is distributed and reproducible."""
