"""Race analytics on the silver layer. Each transformation takes and returns DataFrames."""
