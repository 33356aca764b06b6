"""Column-level functions: code cleaning, dates, bands, hashing randomness and normal tails."""
