"""Text-corpus operators for building language-model training data.

Each module holds one operator as a Spark job over a table of texts;
``queries`` applies them to the tables of a data folder. Nothing else in the
library depends on this subpackage.
"""
