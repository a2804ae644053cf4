"""Preparation of language-model training data: one module per operation.

Every operation takes DataFrames and column names and returns a DataFrame;
``jobs`` applies them to whole tables. Nothing outside this folder imports it.
"""

from pricelens.session import ship_library

ship_library()
