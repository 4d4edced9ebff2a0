"""DataFrame-in, DataFrame-out analyses of the supply tables."""
