"""Column-level helpers: tokeniser, hashes, formats, statistics and dense ids."""
