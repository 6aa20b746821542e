"""Operators that turn a crawl of documents and conversations into training data."""
