"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables listed in `tallyhouse.plans.dataset.Dataset`. Jobs that write tables also accept
``output_dir``, which defaults to a new scratch directory.
"""
