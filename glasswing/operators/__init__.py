"""DataFrame-in, DataFrame-out diagnostic operators."""
