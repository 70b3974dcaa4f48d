"""Named jobs of (spark, data_dir, **params) that read a data folder and compose operators."""
