"""salesframe: customer sales labels and store-item demand forecasts on Spark.

Two jobs share one pattern, aggregating facts relative to a cutoff date:

* ``salesframe.plans.labels`` selects active customers of a dental-lab order
  warehouse and sums their sales over trailing and future calendar months.
* ``salesframe.plans.panel`` / ``features`` / ``models`` turn daily store x
  item sales into window features at many cutoffs and fit per-horizon
  forecasters; ``profiling`` and ``evaluation`` describe the inputs and score
  the outputs; ``streaming`` keeps running totals current from streams.
"""

__version__ = "0.1.0"
