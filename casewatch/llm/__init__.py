"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations; `queries` applies them to a folder of tables.
Nothing else in casewatch depends on this package.
"""
