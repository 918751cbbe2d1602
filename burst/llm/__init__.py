"""Operators that prepare text, pages, vectors and chats for language-model training."""
