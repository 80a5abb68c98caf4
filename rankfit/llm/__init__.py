"""Operators that prepare text, embeddings and dialogues for training language models."""
