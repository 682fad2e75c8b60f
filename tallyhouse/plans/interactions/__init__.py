"""User-product interaction datasets: profiles, affinities, labels and splits."""
