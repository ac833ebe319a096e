"""Text corpus preparation for language model training: filter, deduplicate, mix and pack.

Operators take DataFrames and read only the columns they specify, so other input columns never
cause name collisions. Nothing else in wakeline imports this package.
"""
