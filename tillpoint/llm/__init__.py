"""Corpus preparation: jobs that turn crawled pages and raw documents into training data."""
