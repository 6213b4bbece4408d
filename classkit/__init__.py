"""classkit: feature engineering, linear-SVM training and evaluation over Spark DataFrames.

Two batch jobs are built from the pieces in this package:

* spam detection over whole mail files and headerless ``id,label`` files
  (tokenise, hash term counts, cross-validated linear SVM, hold-out report);
* length-of-stay classes over hospital stay extracts (fill, recode, bin,
  one-hot, code-list embeddings, cross-validated one-vs-rest SVM).

Subpackages:

* ``sources``   -- readers for tables, whole-file corpora, label files and ``;`` CSV extracts
* ``functions`` -- column expressions (tokenisers, id extraction, hash splits, bins)
* ``operators`` -- DataFrame -> DataFrame steps and fitted stages
* ``plans``     -- whole queries taking ``(spark, table_dir)`` and the jobs built from them
* ``streaming`` -- Structured Streaming ingest, upsert and scoring jobs
"""

__version__ = "0.1.0"
