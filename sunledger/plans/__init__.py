"""Jobs that read tables from a directory, compose operators and return a DataFrame.

Jobs that also write files accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Options are keyword-only, and each is exposed as a CLI flag.
"""
