"""Operators that turn raw documents, chats and embeddings into training data."""
