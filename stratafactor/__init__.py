"""stratafactor: matrix factorization of large, sparse user-item rating tables on Spark.

The library reads rating records (typed tables, raw ``user,item,rating`` text or numeric
coordinate cells), numbers their IDs densely, learns user and item factor vectors by
blockwise (stratified) stochastic gradient descent, computes truncated singular value
decompositions, scores user-item pairs and exports the results.  Every function takes and
returns Spark DataFrames; the data work runs on the cluster.

Subpackages
-----------
sources    readers and validators for rating tables, text lines and coordinate cells
functions  column expressions: seeded hashes, vector arithmetic
operators  dictionaries, matrices, profiles, scoring, top-k, export, the SGD block update
plans      multi-step jobs: training, SVD, end-to-end jobs
streaming  incremental ingest, counts and dictionaries with Structured Streaming
"""

__version__ = "0.1.0"
