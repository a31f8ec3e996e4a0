"""DataFrame -> DataFrame operators: parsing, tag expansion, measures,
month-change panes and data-quality profiles.  All work on batch DataFrames;
those without ordering or global state also work on streaming ones."""
