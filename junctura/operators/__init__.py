"""Operators: DataFrame -> DataFrame steps of the catalog, peak and scoring pipeline."""
