"""Operators that turn raw text, pages and chats into training data for language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies them to the
tables of one folder.
"""
