"""streamtally: running word counts, priced totals, keyed state and request answers
on Spark's DataFrame and Structured Streaming APIs.

Subpackages:

* ``functions`` - column expressions: UTF-8 decoding, five tokenizers, strict parsers;
* ``sources`` - text files and topic records (subscribe, decode, resume, publish);
* ``operators`` - word counts, impression totals, request answers, document tables,
  delta merges and running counts over a total order;
* ``streaming`` - restart-safe streaming jobs and the changelog state table;
* ``plans`` - the ready-made queries, each a function of ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
