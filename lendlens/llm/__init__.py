"""Training-data preparation over document, page and embedding tables.

Every module holds one operator with a general DataFrame interface, and beside
it the job that applies the operator to a whole table.
"""
