"""Operators that prepare text and vectors for training language models, each one a Spark job."""
