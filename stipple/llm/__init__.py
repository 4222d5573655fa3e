"""Operators that turn crawled pages and raw documents into training data for language models.

Each operator takes DataFrames and the names of the columns it needs. Operators that return input
rows pass other columns through, except that an output column overwrites one of the same name.
``queries`` applies the operators to a directory of tables. Nothing else in Stipple imports this
package.
"""
