"""Query plan helpers: partition routing, partition pruning and skew-tolerant joins."""
