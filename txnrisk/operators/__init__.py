"""DataFrame operators for sampling, ranking, validation, decoding and report statistics."""
