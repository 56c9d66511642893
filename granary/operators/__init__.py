"""DataFrame operators: profiling, imputation, scaling, splitting, k-means, text."""
