"""Table-level transformations: DataFrame in, DataFrame out, composable with ``.transform``."""
