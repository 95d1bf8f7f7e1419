"""DataFrame transformations; each takes and returns DataFrames and works the
same on batch and streaming input unless its docstring says otherwise."""
