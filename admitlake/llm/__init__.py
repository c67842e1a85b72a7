"""Preparing text for language-model training: one module per operator.

The operators take DataFrames whose column names are parameters and keep no
state between calls; ``jobs`` applies each of them to the stored tables of a
dataset folder.  Nothing outside this subpackage imports it.
"""
