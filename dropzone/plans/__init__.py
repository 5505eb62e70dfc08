"""The analyses: each function takes the export (and companion tables) as DataFrames.

Modules: ``kills``, ``damage``, ``items``, ``modes``, ``movement``, ``quality``,
``matches``, ``feed``, plus whole-analysis ``reports``, the ``load`` jobs and
the placement ``model``.  Next to each analysis sits a ``*_SQL`` constant: an
independent DuckDB statement of the same result over the raw tables, used by
the tests as an oracle.
"""
