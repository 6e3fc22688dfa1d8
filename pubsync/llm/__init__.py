"""Operators that turn a text corpus into training data for language models.

Each operator takes DataFrames and returns a DataFrame. `pubsync.llm.jobs` runs each operator on a
folder of tables. Nothing else in the library depends on this package.

Operators that *add* columns pass all other columns through, regardless of name, and overwrite any
input column with the same name as an added one. All other operators read only the columns they
specify.
"""
