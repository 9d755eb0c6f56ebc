"""Generic DataFrame operators: deduplication, vocabularies, imputation, statistics, rankings, joins."""
