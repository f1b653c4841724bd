"""Training-data operators: tokenising, screening, de-duplicating, packing and searching text corpora.

Every operator takes a DataFrame and the names of its columns, reads only
those columns and returns new rows, so further columns of the input never
clash with the ones it adds.  A null text counts as an empty one.
"""
