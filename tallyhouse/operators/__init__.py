"""DataFrame-to-DataFrame operators: keys, windows, type-2 dimension, sampling, quality checks, metrics."""
