"""The good-tip classifier: feature encoding, repeatable splits, cross-validated logistic
regression, scoring, and a store that keeps each fitted model next to its tuning table."""
