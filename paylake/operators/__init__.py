"""DataFrame transforms: cleaning, key checks, change folding, reports, sketches and models."""
