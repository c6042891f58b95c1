"""Operations of a training-data pipeline: deduplication, classification, scoring, mixing, packing and vector search.

Each module holds one operation as functions on DataFrames; ``queries``
applies them to the tables of a folder.  A document is identified by its
``doc_id``.  Words are maximal runs of bytes outside ASCII white space.
"""
