"""Preparing text corpora for language-model training: filters, joins, scans, sampling and tokens."""
