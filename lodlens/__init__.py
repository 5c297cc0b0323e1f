"""lodlens: profile large RDF knowledge graphs with Spark DataFrames.

The library loads N-Triples dumps (or triples mapped from ordinary tables),
computes the classic 32 dataset statistics per dump, applies change feeds,
and writes the result as a VoID description.  Everything is expressed with
built-in DataFrame operations so Catalyst plans, prunes and pushes down the
work; Python only runs on the driver to build plans.
"""

__version__ = "0.1.0"
