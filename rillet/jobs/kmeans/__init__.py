"""Jobs that train, apply and evaluate k-means."""
