"""Training corpus preparation: extraction, scoring, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Operators read only the specified columns, so
other input columns can have any name.
"""
