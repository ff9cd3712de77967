"""DataFrame-to-DataFrame operators of the landing jobs; each works on batch and stream frames
unless its docstring says it needs a whole ordered input."""
