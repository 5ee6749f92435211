"""Jobs that prepare text corpora for language-model training.

Each module is one operator over DataFrames; ``queries`` applies them to whole
tables.  Nothing else in the library imports this subpackage.
"""
