"""Operators that prepare text, vectors and page addresses for training language models."""
