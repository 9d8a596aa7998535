"""Operators that turn web pages and raw text into training data for language models.

Each operator documents its input columns. Other columns may have any name and are either dropped or
passed through. An output column overwrites any input column with the same name.
"""
