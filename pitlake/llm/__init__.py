"""Preparing text for language-model training: repeats, languages, leaks, web pages, mixing.

Every operator takes and returns Spark DataFrames and keeps only the columns
it names, so extra columns of the input never clash with its own.  ``queries``
applies the operators to whole tables with production settings.
"""
