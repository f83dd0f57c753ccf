"""Column expressions: tokenizers, strict parsers, shingles, markup extraction and time series."""
