"""DataFrame operators: cleaning, metrics, expectations, dedup, merges, high-water marks,
corrections, profiles and the size checks that guard broadcasts."""
