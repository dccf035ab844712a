"""Table operators: DataFrame transformations parameterized by key and value columns."""
