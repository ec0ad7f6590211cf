"""cobasket: exact market-basket analytics on Spark DataFrames.

The package turns raw interaction records (who reviewed which business, who
bought which part) into baskets and finds every set of items that occurs
together in at least a given number of baskets.  Every step is a DataFrame
operator, so Catalyst and adaptive execution plan the work and it scales with
the cluster:

* ``sources``   - readers and writers for the raw feeds, pair text and reports
* ``functions`` - Column expressions on itemsets (format, prefix, thresholds)
* ``operators`` - baskets, level-wise mining, SON, support counting, candidate
                  joins, rules, similarity, sketches and graph components
* ``plans``     - end-to-end jobs over the review and order tables
* ``streaming`` - Structured Streaming versions of the extraction and counts
"""

__version__ = "0.1.0"
