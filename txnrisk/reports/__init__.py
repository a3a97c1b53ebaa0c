"""Functions that build report DataFrames from records, scores or messages."""
